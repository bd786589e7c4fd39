"""Synthetic training examples for the secret tagger, since corpora have no labelled secrets.

Random strings in common credential formats are injected into corpus excerpts, in the contexts where
credentials typically leak. Hard negatives are injected in the same contexts. All values are
randomly generated and none is a real credential.
"""

import random
import string

HEX, DIGITS = "0123456789abcdef", string.digits
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits

# Config key names and assignment syntaxes.
SECRET_NAMES = """password passwd pwd passphrase db_password secret client_secret secret_key token
    access_token auth_token api_key apikey apiKey access_key private_key credential auth""".split()
NON_SECRET_NAMES = (
    """name user username host port timeout path url version id email title mode region
    color max_tokens key_length token_type sort_key password_hint""".split()
)
ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{} = {}",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
)

# Contexts for secrets without a key name, placeholder values, and prose mentions of secrets.
SECRET_CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    "{}.",
    '"{}"',
    "({})",
    "use {} to log in",
    "Authorization: Bearer {}",
)
URL_SCHEMES = ("postgres", "mysql", "https", "redis", "amqp")
KEY_PREFIXES = ("ghp_", "sk-", "sk_live_", "xoxb-", "glpat-", "hf_", "AIza")
PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "",
    "********",
    "<hidden>",
    "${TOKEN}",
    "input()",
)
MENTION_TEMPLATES = (
    "the {} is {}",
    "your {} {}",
    "a {} for {}",
    "{}, {}",
    "{}. {}",
    "{} {}",
)
PUNCTUATION_NOISE = ("!!", "***", "###", "$$$", "%%%", "&&&", " |", ";", "?")


def inject_secrets(
    excerpt: str, chance: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Inject secrets and hard negatives into an excerpt, and return the text and secret spans."""
    words = excerpt.split(" ")
    vocabulary = [word for word in words if word.isalpha()] or NON_SECRET_NAMES
    if chance.random() < 0.2:
        words = words[: chance.randrange(4)]
    parts = [(word, "", "") for word in words]
    for _ in range(chance.randint(1, 5)):
        generate = (
            _generate_secret if chance.random() < 0.35 else _generate_hard_negative
        )
        prefix, secret, suffix = generate(chance, vocabulary)
        noise = (
            chance.choice(PUNCTUATION_NOISE) if suffix and chance.random() < 0.1 else ""
        )
        parts.insert(chance.randint(0, len(parts)), (prefix, secret, suffix + noise))

    text, spans = "", []
    for prefix, secret, suffix in parts:
        if secret:
            spans.append((len(text + prefix), len(text + prefix + secret)))
        text += f"{prefix}{secret}{suffix} "
    return text, spans


def _generate_secret(
    chance: random.Random, vocabulary: list[str]
) -> tuple[str, str, str]:
    """Generate a secret and its context as ``(prefix, secret, suffix)``."""
    word = chance.choice(vocabulary)
    draw = chance.random()
    if draw < 0.4:
        prefix, suffix = chance.choice(SECRET_CONTEXT_TEMPLATES).split("{}")
        return prefix, _generate_api_key(chance), suffix
    secret = (
        _generate_password(chance, vocabulary)
        if chance.random() < 0.5
        else _generate_api_key(chance)
    )
    if draw < 0.5:
        return (
            f"{chance.choice(URL_SCHEMES)}://{word}:",
            secret,
            f"@{word}.example.com/{word}",
        )
    name = _randomize_case(chance, chance.choice(SECRET_NAMES))
    prefix, suffix = (
        chance.choice(ASSIGNMENT_TEMPLATES).replace("{}", name, 1).split("{}")
    )
    return prefix, secret, suffix


def _generate_hard_negative(
    chance: random.Random, vocabulary: list[str]
) -> tuple[str, str, str]:
    draw = chance.random()
    secret_name = _randomize_case(chance, chance.choice(SECRET_NAMES))
    if draw < 0.15:
        return (
            "",
            "",
            chance.choice(MENTION_TEMPLATES).format(
                secret_name, chance.choice(vocabulary)
            ),
        )
    if draw < 0.22:
        return (
            "",
            "",
            chance.choice(ASSIGNMENT_TEMPLATES).format(
                secret_name, chance.choice(PLACEHOLDERS)
            ),
        )
    value = _generate_non_secret(chance, vocabulary)
    name = _randomize_case(chance, chance.choice(NON_SECRET_NAMES))
    return (
        "",
        "",
        (
            chance.choice(ASSIGNMENT_TEMPLATES).format(name, value)
            if draw < 0.5
            else value
        ),
    )


def _generate_api_key(chance: random.Random) -> str:
    def random_chars(alphabet: str, min_length: int = 20, max_length: int = 48) -> str:
        return _random_string(chance, alphabet, min_length, max_length)

    formats = (
        lambda: random_chars(HEX, 32, 64),
        lambda: random_chars(HEX.upper(), 32, 64),
        lambda: random_chars(BASE62),
        lambda: random_chars(BASE62, 1, 1)
        + random_chars(BASE62 + "+/", 30)
        + "=" * chance.randrange(3),
        lambda: "AKIA" + random_chars(BASE32, 16, 16),
        lambda: chance.choice(KEY_PREFIXES) + random_chars(BASE62),
        lambda: f"eyJ{random_chars(BASE62)}.eyJ{random_chars(BASE62)}.{random_chars(BASE62 + '-_')}",
    )
    return chance.choice(formats)()


def _generate_password(chance: random.Random, vocabulary: list[str]) -> str:
    if chance.random() < 0.4:
        return _random_string(chance, BASE62, 8, 18)
    words = (
        _randomize_case(chance, word)
        for word in chance.choices(vocabulary, k=chance.randint(2, 3))
    )
    separator = chance.choice(["", "", "", "-", "_", "!", "$"])
    return separator.join(words) + _random_string(chance, DIGITS, 0, 4)


def _generate_non_secret(chance: random.Random, vocabulary: list[str]) -> str:
    def digits(min_length: int, max_length: int = 0) -> str:
        return _random_string(chance, DIGITS, min_length, max_length or min_length)

    word1, word2, word3 = chance.choices(vocabulary, k=3)
    formats = (
        lambda: _randomize_case(chance, word1 + word2 + word3),
        lambda: word1 + word2.title() + word3.title() + digits(0, 2),
        lambda: _randomize_case(chance, f"{word1}_{word2}{digits(0, 3)}"),
        lambda: f"{word1}{chance.choice(['', '.'])}{digits(0, 3)}@mail{digits(0, 1)}.example.com",
        lambda: f"https://{word1}.example.com/{word2}/{digits(1, 8)}?{word3}={digits(1, 3)}",
        lambda: f"/{word1}/{word2}{digits(0, 2)}.txt",
        lambda: digits(1, 19),
        lambda: ".".join(digits(1, 3) for _ in range(chance.randint(2, 4))),
        lambda: f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
        lambda: f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}",
        lambda: "-".join(_random_string(chance, HEX, n, n) for n in (8, 4, 4, 4, 12)),
        lambda: chance.choice(["", "#", "0x"]) + _random_string(chance, HEX, 6, 8),
        lambda: chance.choice(["", word1])
        + chance.choice("==--_*#+/.~") * chance.randint(3, 30),
    )
    return chance.choice(formats)()


def _random_string(
    chance: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))


def _randomize_case(chance: random.Random, word: str) -> str:
    return chance.choice([word, word, word.upper(), word.title()])
