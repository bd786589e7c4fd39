"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

# Column names used by operators that may collide with columns in an input corpus.
CONFLICTING_COLUMN_NAMES = """bits cell component_id curve digit familiarity file ids keep_id kept key lang_pred
    layout length n_tokens offset piece position rank rest row run salt score secrets sequence_id
    shard size slot turns uses word""".split()

SYLLABLES = "an ble ed en er es he in ing ly nd on or ou re sh st th tion wh".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate deterministic text made of English-like words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "two  WORDS\n",
    "12 345 !?",
    "it's 'tis we'll 'RE ''s \n's x'll'd",
    "naïve Straße 東京 ١٢٣ é 🙂🙂   x　\u0085\x1c\x00end  ",
    "before<|endoftext|> after <|endoftext|><|endoftext|>'s <|endoftext",
    "|> a repeated row",
    "|> a repeated row",
    " " + "x" * 5_001 + " " * 700 + "=" * 999,
    generate_text(40_000, seed=0),
]

# Generates text from characters that exercise the text-splitting rules.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t'sStdmlrev1!é東  🙂", "<|endoftext|>"])
    | st.characters(codec="utf-8"),
    max_size=30,
).map("".join)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a three-partition DataFrame of texts with sequential IDs and all conflicting columns."""
    data = {
        name: pa.array(["clash"] * len(texts), pa.string())
        for name in (*CONFLICTING_COLUMN_NAMES, "lang")
    }
    data |= {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(data | columns)).repartition(3, "doc_id")
