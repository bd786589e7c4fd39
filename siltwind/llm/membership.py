"""Semi and anti joins of wide rows against a set of ids, without shuffling definite non-matches.

A Bloom filter of the ids is broadcast first. It is a table of at most ``FILTER_WORDS`` words,
regardless of the number of ids. Very large id sets raise its false positive rate, so ``semi_join``
and ``anti_join`` always follow it with an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 21


def bloom_semi_join(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return all rows whose key is in the single-column ``ids``, plus any false positives."""
    return _apply_bloom_filter(df, ids, key, "left_semi")


def bloom_anti_join(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _apply_bloom_filter(df, ids, key, "left_anti")


def semi_join(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return exactly the rows whose key is in the single-column ``ids``, unchanged."""
    return _join_ids(bloom_semi_join(df, ids, key), ids, key, "left_semi")


def anti_join(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return exactly the rows whose key is not in the single-column ``ids``, unchanged."""
    false_positives = _join_ids(bloom_semi_join(df, ids, key), ids, key, "left_anti")
    return bloom_anti_join(df, ids, key).union(false_positives)


def _join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    ids = ids.toDF(key)
    return df.join(ids, df[key] == ids[key], how)


def _apply_bloom_filter(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    word_idx, mask = _bloom_word_and_mask(ids[0])
    bloom_filter = ids.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    word_idx, mask = _bloom_word_and_mask(df[key])
    might_contain = (word_idx == bloom_filter["word"]) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Hash an id to its Bloom filter word index and a mask of its three bits in that word."""
    key_hash = F.xxhash64(key.cast("long"))
    one = F.lit(1).cast("long")
    a, b, c = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), a.bitwiseOR(b).bitwiseOR(c)
