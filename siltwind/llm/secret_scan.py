"""Credential detection and redaction using a conditional random field and three fixed regexes.

Regex matches are always reported, whatever the model predicts. The tagger adds what they miss, such
as bearer tokens, prefixed keys and passwords in URLs. Each text is scanned in full in its partition.
"""

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.llm import crf, secret_examples
from siltwind.llm.batches import repartition_for_arrow, text_slices, sanitized_text
from siltwind.llm.groups import bounded_sample
from siltwind.llm.secret_features import N_FEATURES, Tokens

# Maps each kind to a regex whose last group captures the secret, and the minimum secret length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
CRF_KIND = "crf"
KINDS = (*PATTERNS, CRF_KIND)
EXCERPT_CHARACTERS = 200
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def fit_tagger(docs: DataFrame, n_examples: int = 6_000, seed: int = 0) -> crf.Tagger:
    """Fit the tagger on ``n_examples`` short examples, which bounds the data sent to the driver.

    Each is an excerpt of a sampled document, so the tagger learns the corpus vocabulary as
    non-secret. Documents are reused if there are too few, and an empty corpus yields purely
    synthetic examples.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    n_offsets = F.greatest(F.length("text") - EXCERPT_CHARACTERS + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("doc_id"), n_offsets) + 1, EXCERPT_CHARACTERS
    )
    sampled = bounded_sample(
        texts.select("doc_id", excerpt.alias("text")), "doc_id", n_examples, seed
    )
    # Drop the first and last words so that a truncated secret is not labelled as non-secret.
    excerpts = [" ".join(row.text.split(" ")[1:-1]) for row in sampled.collect()]
    return fit_on_excerpts(excerpts or [""], n_examples, seed)


def fit_on_excerpts(excerpts: list[str], n_examples: int, seed: int) -> crf.Tagger:
    """Fit the tagger on the excerpts, using injected secrets and regex matches as labels."""
    rng = random.Random(seed)
    examples = [
        secret_examples.inject_secrets(excerpts[n % len(excerpts)], rng)
        for n in range(n_examples)
    ]
    tokens = Tokens(pa.array([text for text, _ in examples]))
    starts = tokens.code_points_before(np.arange(len(tokens.starts)), tokens.starts)
    tags = np.full(len(starts), crf.OUTSIDE)
    for (text, spans), first, stop in zip(examples, tokens.offsets, tokens.offsets[1:]):
        regex_spans = [span[1:] for span in _pattern_spans(text, ("access", "hex"))]
        for span in regex_spans + spans:
            begin, end = first + np.searchsorted(starts[first:stop], span)
            tags[begin:end] = [crf.BEGIN, *[crf.INSIDE] * (end - begin)][: end - begin]
    return crf.fit(
        np.array(list(tokens.features())), tags, tokens.offsets, N_FEATURES, seed=seed
    )


def scan(docs: DataFrame, tagger: crf.Tagger, whole_matches: bool = False) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (``kind``, ``start``, ``end``) structs.

    Offsets are zero-based code points and the end is exclusive. Spans are sorted by start, then in
    ``KINDS`` order; spans of different kinds may overlap. Null or empty text yields an empty array.
    All rows are preserved, including duplicates. An assignment's span covers its value, or with
    ``whole_matches`` the full regex match, starting at the key name.
    """
    return repartition_for_arrow(docs).withColumn(
        "secrets", _detect_secrets(docs.sparkSession, tagger, whole_matches)
    )


def redact(docs: DataFrame, tagger: crf.Tagger, mask: str = "<SECRET>") -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows are preserved. Null texts and texts without secrets are unchanged.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    @F.arrow_udf("string")
    def masked_text(texts: pa.Array) -> pa.Array:
        detections = zip(texts, find_spans(texts, crf.Tagger(*tagger_broadcast.value)))
        redacted = (
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in detections
        )
        return pa.array(redacted, pa.string())

    return repartition_for_arrow(docs).withColumn(
        "text", F.coalesce(masked_text(sanitized_text()), "text")
    )


def find_spans(
    texts: pa.Array, tagger: crf.Tagger, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans of each text, sorted by start offset."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in PATTERNS.items():
        # Prefilter with Arrow, which finds matching texts quickly but returns no match offsets.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            spans_by_row[row] += _pattern_spans(
                texts[row].as_py(), [kind], whole_matches
            )
    for row_slice in text_slices(texts):
        for row, start, end in _tagged_spans(texts[row_slice], tagger):
            spans_by_row[row_slice.start + row].append((CRF_KIND, start, end))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _detect_secrets(
    spark: SparkSession, tagger: crf.Tagger, whole_matches: bool
) -> Column:
    tagger_broadcast = spark.sparkContext.broadcast(tuple(tagger))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            find_spans(texts, crf.Tagger(*tagger_broadcast.value), whole_matches),
            SPANS_TYPE,
        )

    return secret_spans(sanitized_text())


def _pattern_spans(
    text: str, kinds: Iterable[str], whole_matches: bool = False
) -> Iterator[Span]:
    for kind in kinds:
        pattern, min_length = PATTERNS[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield kind, *match.span(0 if whole_matches else match.lastindex)


def _tagged_spans(
    texts: pa.Array, tagger: crf.Tagger
) -> Iterator[tuple[int, int, int]]:
    """Decode BIO tags into ``(row, start, end)`` spans. An orphan inside tag also starts a span."""
    tokens = Tokens(texts)
    emissions = crf.emission_scores(tagger.weights, tokens.features())
    tags = crf.viterbi(emissions, tokens.offsets, tagger.transitions)
    secret_idx = np.flatnonzero(tags != crf.OUTSIDE)
    is_start = (tags[secret_idx] == crf.BEGIN) | (np.diff(secret_idx, prepend=-2) > 1)
    is_start |= np.isin(secret_idx, tokens.offsets)
    first_idx = secret_idx[is_start]
    last_idx = secret_idx[np.roll(is_start, -1)]
    starts = tokens.code_points_before(first_idx, tokens.starts[first_idx])
    ends = tokens.code_points_before(last_idx, tokens.stops[last_idx])
    return zip(tokens.text[first_idx].tolist(), starts.tolist(), ends.tolist())


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts = [text[: spans[0][1]]]
    masked_end = spans[0][2]
    for _, start, end in spans:
        if start > masked_end:
            unmasked_parts.append(text[masked_end:start])
        masked_end = max(masked_end, end)
    return mask.join([*unmasked_parts, text[masked_end:]])
