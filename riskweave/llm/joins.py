"""Skew-aware joins between a corpus and tables derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, broadcast_if_small, can_broadcast
from riskweave.llm.corpus import materialize

MIN_ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table, broadcasting if small and salting otherwise.

    ``count_col`` is the column of ``lookup`` that holds the number of ``df`` rows per ``key``.
    """
    if can_broadcast(lookup.count()):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(
        df, lookup, lookup.select(key, count_col), MIN_ROWS_PER_SALT, how
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    rows_per_salt: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` to ``right``, salting hot keys to mitigate skew.

    ``key_counts`` has two columns: the join key, then its row count in ``left``. The rows of each
    hot key are spread over as many salt buckets as needed, and its rows in ``right`` are replicated
    to every bucket. At most ``MAX_HOT_KEYS`` keys are treated as hot.
    """
    key, count_col = key_counts.columns
    total_rows, max_count = (
        key_counts.agg(F.sum(count_col), F.max(count_col)).fillna(0).first()
    )
    bucket_size = max(rows_per_salt, total_rows // MAX_HOT_KEYS)
    if max_count <= bucket_size:
        return left.join(right, key, how)

    salt_counts = key_counts.select(
        key, F.ceil(F.col(count_col) / bucket_size).alias("_salts")
    )
    hot_keys = F.broadcast(materialize(salt_counts.where("_salts > 1")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")

    hashable_cols = [name for name, data_type in left.dtypes if "map<" not in data_type]
    salted_left = add_salt(
        left, F.pmod(F.xxhash64(*hashable_cols), F.coalesce("_salts", F.lit(1)))
    )
    replicated_right = add_salt(
        right, F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` exists in the materialized ``lookup`` table."""
    return df.join(broadcast_if_small(lookup.select(key)), key, "semi")


def replicate_rows(
    documents: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate or drop rows so that each ``key`` has its target row count.

    ``copy_counts`` holds the current (``rows``) and target (``copies``) count per key. Keys missing
    from it are left unchanged, and only entries whose counts differ are joined. If different rows
    share a key, the one with the lowest hash is replicated, regardless of row order.
    """
    changes = materialize(copy_counts.where("rows != copies"))
    keyed = documents.select(key.alias("key"), F.struct("*").alias("document"))
    joined = lookup_join(keyed, changes, "key", "rows", "left")
    result = joined.where("coalesce(rows, 1) = 1")
    if not changes.where("rows > 1").isEmpty():
        canonical = "min_by(document, xxhash64(string(document)))"
        deduped = aggregate(
            joined.where("rows > 1"), ["key", "rows", "copies"], document=canonical
        )
        result = result.unionByName(deduped)
    copies = F.explode(F.expr("array_repeat(0, int(coalesce(copies, 1)))"))
    return result.select("document", copies).select("document.*")
