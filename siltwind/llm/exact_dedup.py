"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each level splits every unresolved group by the next bytes of its
texts. A group is resolved when it has one member or its texts are exhausted, in which case they are
byte-identical. No digest is used, so hash collisions are impossible.

Most documents are unique after the first level, where their text is dropped. The digit width grows
at each level, so the number of levels is logarithmic in the longest common prefix of any two texts.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.llm.batches import select_id_and_text
from siltwind.llm.groups import with_group_aggregates
from siltwind.llm.membership import semi_join, anti_join
from siltwind.llm.scratch import settle, materialize_result

MAX_RADIX_DIGIT_WIDTH = 1 << 24

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalize_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with each run of ASCII whitespace collapsed to one space."""
    return select_id_and_text(docs).withColumn(
        "text", F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    )


def duplicate_groups(
    docs: DataFrame,
    normalize: bool = True,
    initial_width: int = 64,
    growth_factor: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Among identical texts, the one with the smallest id is kept. Null and empty texts are equal;
    whitespace-only text is not empty. A prefix never matches a longer text. Duplicate input rows
    are each counted and produce duplicate output rows. Empty input returns no rows.

    Args:
        normalize: compare the output of ``normalize_texts`` instead of the raw texts.
        initial_width: digit width at the first level, in bytes.
        growth_factor: digit width multiplier per level. Digit widths do not affect the result.
    """
    if initial_width < 1 or growth_factor < 1:
        raise ValueError("digits must be at least one byte wide")
    texts = normalize_texts(docs) if normalize else select_id_and_text(docs)
    groups = materialize_result(
        docs.sparkSession,
        "duplicate-groups",
        lambda: _partition(texts, initial_width, growth_factor),
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def without_duplicates(docs: DataFrame, normalize: bool = True) -> DataFrame:
    """Return the documents kept by ``duplicate_groups``, unchanged. Duplicate rows appear once."""
    duplicates = duplicate_groups(docs, normalize).filter(F.col("group_size") > 1)
    canonical_docs = semi_join(
        docs, duplicates.filter("kept").select("doc_id")
    ).dropDuplicates(["doc_id"])
    return anti_join(docs, duplicates.select("doc_id")).union(canonical_docs)


def _partition(texts: DataFrame, width: int, growth_factor: int) -> DataFrame:
    root_group = F.lit(0).cast("long").alias("keep_id")
    unresolved = texts.select(
        "doc_id", root_group, F.col("text").cast("binary").alias("rest")
    )
    resolved = []
    while not resolved or not unresolved.isEmpty():
        level = settle(_split(unresolved, width), "radix-level")
        resolved.append(level.filter(F.col("rest").isNull()).drop("rest"))
        unresolved = level.filter(F.col("rest").isNotNull())
        width = min(width * growth_factor, MAX_RADIX_DIGIT_WIDTH)
    return reduce(DataFrame.union, resolved)


def _split(groups: DataFrame, width: int) -> DataFrame:
    """Split groups, keyed by smallest id, on the next digit. Resolved ones get a null ``rest``."""
    digits = groups.select(
        "doc_id",
        F.col("keep_id").alias("parent"),
        F.substring("rest", 1, width).alias("digit"),
        F.substr("rest", F.lit(width + 1)).alias("rest"),
    )
    subgroups = with_group_aggregates(
        digits,
        ["parent", "digit"],
        "doc_id",
        keep_id=(F.min, "doc_id"),
        group_size=(F.sum, F.lit(1)),
    )
    is_unresolved = (F.col("group_size") > 1) & (F.length("digit") == width)
    remaining_bytes = F.when(is_unresolved, F.col("rest")).alias("rest")
    return subgroups.select("doc_id", "keep_id", "group_size", remaining_bytes)
