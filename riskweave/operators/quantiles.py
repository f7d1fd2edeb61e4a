"""Compute exact quantiles of many features at once, without sorting or collecting their values.

Spark's ``percentile`` holds all distinct values of a feature in one task. This module uses
histograms instead. The first pass counts values in log-scale buckets to locate each target rank.
Later passes refine only those buckets, until each holds a single distinct value. This usually
takes two passes, or three to four on very large tables. Only buckets that contain a target rank,
at most two per quantile, are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, create_single_partition_df

# Buckets with up to this many rows are split by distinct value; larger ones by equal-width range.
MAX_ROWS_BY_VALUE = 65_536
PARTS_PER_CELL = 4_096
_LOG_BUCKET_EXPR = "floor(signum(value) * log1p(abs(value)) * 32)"


class Quantile(NamedTuple):
    """A cut point, with the cumulative ``weight`` and ``bad`` count up to it."""

    value: float
    weight: int
    bad: int


class _Bucket(NamedTuple):
    """A feature's values from ``low`` to ``high``, at ranks ``start`` to ``end - 1`` of ``n``."""

    slot: int
    n: int
    low: float
    high: float
    start: int
    end: int
    bad_before: int
    bad_through: int

    def is_open(self, num_bins: int) -> bool:
        """Return whether this bucket must be split further to resolve an interior quantile."""
        ranks = (
            rank
            for index in range(1, num_bins)
            for rank in _bounding_ranks(self.n, index, num_bins)
        )
        return self.low < self.high and any(
            self.start <= rank < self.end for rank in ranks
        )


_BUCKET_SCHEMA = (
    "slot int, n bigint, low double, high double, "
    "start bigint, end bigint, bad_before bigint, bad_through bigint"
)


def exact_quantiles(values_df: DataFrame, num_bins: int) -> dict[int, list[Quantile]]:
    """Return the edges of ``num_bins`` equal-frequency bins per ``slot``, from minimum to maximum.

    ``values_df`` has the columns ``slot``, ``value`` (not null or NaN), ``weight`` (the number of
    rows represented) and ``bad`` (how many of those are bad). Quantile q is interpolated linearly
    at the zero-based sorted position (n - 1) * q, which is computed with integer arithmetic.
    """
    initial_df = values_df.selectExpr(
        "*", "bigint(NULL) AS n", "0L AS start", "0L AS bad_before"
    )
    buckets = _find_quantile_buckets(initial_df, _LOG_BUCKET_EXPR, num_bins)
    sub_bucket_expr = (
        f"if(end - start <= {MAX_ROWS_BY_VALUE}, value, "
        f"floor((value - low) / (high - low) * {PARTS_PER_CELL}))"
    )
    while unresolved := [bucket for bucket in buckets if bucket.is_open(num_bins)]:
        bounds_df = F.broadcast(
            create_single_partition_df(
                values_df.sparkSession, unresolved, _BUCKET_SCHEMA
            )
        )
        in_range_df = values_df.join(bounds_df, "slot").where(
            "value >= low AND value <= high"
        )
        buckets = [bucket for bucket in buckets if not bucket.is_open(num_bins)]
        buckets += _find_quantile_buckets(in_range_df, sub_bucket_expr, num_bins)

    buckets_by_slot = defaultdict(list)
    for bucket in sorted(buckets):
        buckets_by_slot[bucket.slot].append(bucket)
    return {
        slot: _interpolate(slot_buckets, num_bins)
        for slot, slot_buckets in buckets_by_slot.items()
    }


def _find_quantile_buckets(
    values_df: DataFrame, bucket_expr: str, num_bins: int
) -> list[_Bucket]:
    """Count values by ``bucket_expr`` and collect the buckets that bound a quantile's position."""
    counts_df = aggregate(
        values_df,
        ["slot", "n", "start", "bad_before", F.expr(bucket_expr)],
        size="sum(weight)",
        bad="sum(bad)",
        low="min(value)",
        high="max(value)",
    )
    parent_window = (
        "PARTITION BY slot, start ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    ranked_df = counts_df.selectExpr(
        *("slot", "size", "bad", "low", "high"),
        f"coalesce(n, sum(size) OVER ({parent_window} UNBOUNDED FOLLOWING)) AS n",
        f"start + sum(size) OVER ({parent_window} CURRENT ROW) AS end",
        f"bad_before + sum(bad) OVER ({parent_window} CURRENT ROW) AS bad_through",
    )
    has_target_rank = f"(n - 1) * part > (end - size - 1) * {num_bins} AND (n - 1) * part < end * {num_bins}"
    targets_df = ranked_df.where(
        f"exists(sequence(0, {num_bins}), part -> {has_target_rank})"
    ).selectExpr(
        "slot",
        "n",
        "low",
        "high",
        "end - size",
        "end",
        "bad_through - bad",
        "bad_through",
    )
    return [_Bucket(*row) for row in targets_df.collect()]


def _bounding_ranks(n: int, index: int, num_bins: int) -> tuple[int, int]:
    """Return the floor and ceiling of a quantile's position."""
    return (n - 1) * index // num_bins, -(-(n - 1) * index // num_bins)


def _interpolate(buckets: Sequence[_Bucket], num_bins: int) -> list[Quantile]:
    n = buckets[0].n

    def compute_quantile(index: int) -> Quantile:
        lower, upper = (
            next(bucket for bucket in buckets if rank < bucket.end)
            for rank in _bounding_ranks(n, index, num_bins)
        )
        value = lower.high
        if upper is not lower:
            value += (upper.low - value) * ((n - 1) * index % num_bins / num_bins)
            value = min(value, math.nextafter(upper.low, -math.inf))
        return Quantile(value, lower.end, lower.bad_through)

    return [
        Quantile(buckets[0].low, 0, 0),
        *map(compute_quantile, range(1, num_bins + 1)),
    ]
