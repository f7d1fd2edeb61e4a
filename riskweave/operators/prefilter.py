"""Prefilter a large table with a Bloom filter to reduce the data shuffled by a join.

The join keys are hashed into a fixed-size blocked Bloom filter (Putze et al., 2007), which can be
broadcast regardless of the key count. False positives are possible, so an exact join must follow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import MAX_BROADCAST_ROWS, aggregate

# Maximum number of 64-bit words, one per row. Beyond its capacity, the filter matches most rows.
FILTER_WORDS = MAX_BROADCAST_ROWS
FILTER_CAPACITY = 32 * FILTER_WORDS


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` is in ``keys_df``, plus any false positives."""
    return _bloom_join(df, keys_df, join_key, "semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df`` that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, keys_df, join_key, "anti")


def _bloom_join(
    df: DataFrame, keys_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    key_hash = f"xxhash64({join_key})"
    word_index = f"pmod(shiftright({key_hash}, 12), {FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (0, 6)
    )
    bloom_df = aggregate(
        keys_df, [F.expr(f"{word_index} AS _word")], _bits=f"bit_or({mask})"
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0"),
        how,
    )
