"""Single-pass approximations of quantiles, ROC-AUC and distinct counts.

By default Spark merges the sketches of all tasks in a single reducer, and a large table has
hundreds of thousands of tasks. This module uses a two-stage aggregation instead: sketches from
consecutive tasks are merged into a small number of *shards*, and then the shards are merged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.execution import aggregate, create_single_partition_df
from riskweave.functions.constants import constant

TASKS_PER_RUN = 256
MAX_SHARDS = 256
# Each shard is summarized by this many evenly spaced quantiles, each with a relative rank error of
# at most 1/4000. The total error in the shard's distribution is at most 1/2000.
_POINTS = 2_000
_ACCURACY = 4_000
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_LOG_REGISTERS = 15


def sketched_quantiles(
    values: DataFrame, key: str, shares: Sequence[float]
) -> DataFrame:
    """Return quantile ``estimates`` of ``value`` per ``key``.

    The count (``size``), minimum (``low``) and maximum (``high``) are exact.
    """
    return aggregate(
        _weighted_sketch_points(values, [key]),
        [key],
        size=f"sum(size) div {_POINTS}",
        low="min(low)",
        high="max(high)",
        estimates=f"percentile(point, {constant(shares, 'array<double>')}, size)",
    )


def sketched_roc_auc(scores: DataFrame, key: str) -> DataFrame:
    """Estimate the ROC-AUC of ``value`` against ``is_positive`` per ``key``, to within 0.001.

    The error bound is rank-based, so it holds regardless of skew or ties. Nulls are ignored.
    """
    points = aggregate(
        _weighted_sketch_points(scores, [key, "is_positive"]),
        [key, "point"],
        hits="sum(if(is_positive, size, 0))",
        misses="sum(if(is_positive, 0, size))",
    )
    # The window size is bounded because both the shard count and the points per shard are capped.
    cumulative_positives = f"sum(hits) OVER (PARTITION BY {key} ORDER BY point DESC)"
    concordant = "sum(misses * (through - hits / 2))"
    pairs = "double(sum(hits)) * sum(misses)"
    return aggregate(
        points.selectExpr("*", f"{cumulative_positives} AS through"),
        [key],
        positives=f"sum(hits) div {_POINTS}",
        negatives=f"sum(misses) div {_POINTS}",
        auc_estimate=f"if({pairs} > 0, least({concordant} / ({pairs}), 1D), NULL)",
    )


def sketched_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's approximate distinct count and an exact ``is_constant`` flag.

    Two distinct hashes prove that a column is not constant, so only columns with an estimate of
    one need a second scan.
    """
    shard_aggs, merge_aggs = {}, {}
    for i, name in enumerate(df.columns):
        hashed = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        shard_aggs[f"count_{i}"] = f"count(`{name}`)"
        shard_aggs[f"sketch_{i}"] = f"hll_sketch_agg({hashed}, {_LOG_REGISTERS})"
        estimate = f"hll_sketch_estimate(hll_union_agg(sketch_{i}, true))"
        merge_aggs[f"column_{i}"] = f"array(coalesce(sum(count_{i}), 0), {estimate})"
    [row] = aggregate(
        aggregate(_sharded(df), ["_shard"], **shard_aggs), [], **merge_aggs
    ).collect()
    column_stats = dict(zip(df.columns, row))

    is_constant = {name: estimate == 0 for name, (_, estimate) in column_stats.items()}
    if candidates := [
        name for name, (_, estimate) in column_stats.items() if estimate == 1
    ]:
        [constant_flags] = df.selectExpr(
            *(f"min(`{c}`) = max(`{c}`)" for c in candidates)
        ).collect()
        is_constant.update(zip(candidates, constant_flags))
    return create_single_partition_df(
        df.sparkSession,
        ((name, *counts, is_constant[name]) for name, counts in column_stats.items()),
        "column_name string, value_count bigint, distinct_estimate bigint, is_constant boolean",
    )


def _sharded(df: DataFrame) -> DataFrame:
    shard_expr = f"spark_partition_id() div {TASKS_PER_RUN} % {MAX_SHARDS}"
    return df.selectExpr("*", f"{shard_expr} AS _shard")


def _weighted_sketch_points(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per evenly spaced quantile ``point``, weighted by its shard's ``size``."""
    percentiles = constant(
        [(i + 0.5) / _POINTS for i in range(_POINTS)], "array<double>"
    )
    shards = aggregate(
        _sharded(values),
        [*keys, "_shard"],
        size="count(value)",
        low="min(value)",
        high="max(value)",
        points=f"percentile_approx(value, {percentiles}, {_ACCURACY})",
    )
    return shards.selectExpr(
        *keys, "size", "low", "high", "explode_outer(points) AS point"
    )
