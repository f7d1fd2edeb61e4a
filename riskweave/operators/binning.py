"""Bin many numeric features at once, and count the rows in each bin.

Every binning strategy returns one row per ``feature`` and 1-based ``bin_no``, including empty bins,
with its ``lower_edge``, ``upper_edge``, row count (``weight``) and high-risk row count (``bad``).
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskweave.execution import aggregate, materialize, create_single_partition_df
from riskweave.functions.constants import by_slot
from riskweave.functions.numbers import bin_index, is_finite
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.quantiles import exact_quantiles
from riskweave.operators.sketches import sketched_quantiles
from riskweave.schemas import LABEL

BINS = 5
_SUM_AGGREGATES = {"weight": "sum(weight)", "bad": "sum(bad)"}
_BIN_SCHEMA = "feature string, bin_no int, lower_edge double, upper_edge double"


@dataclass(frozen=True)
class Distribution:
    """The finite values of several features, in long format.

    ``rows`` holds a feature's index in ``names`` (``slot``), a ``value``, and the number of source
    rows it represents (``weight``). If those rows are labelled, ``bad`` counts the high-risk ones.
    """

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(cls, features: FeatureSet) -> "Distribution":
        bad_sql = LABEL if LABEL in features.rows.columns else "0"
        values_df = features.by_slot().where(is_finite("value"))
        return cls(
            values_df.selectExpr("*", "1 AS weight", f"{bad_sql} AS bad"),
            features.names,
        )

    def condensed(self) -> "Distribution":
        """Materialize one row per feature and distinct value to avoid rescanning the source."""
        value_counts_df = aggregate(self.rows, ["slot", "value"], **_SUM_AGGREGATES)
        return Distribution(materialize(value_counts_df), self.names)

    def per_feature(self, **aggregates: str) -> list[Row]:
        """Collect one row of ``slot`` and SQL aggregates for each feature that has values."""
        return aggregate(self.rows, ["slot"], **aggregates).collect()

    def quantiles(self, num_bins: int) -> list[list[float] | None]:
        """Return each feature's exact quantiles for ``num_bins`` bins, from minimum to maximum."""
        quantiles_by_slot = exact_quantiles(self.rows, num_bins)
        return [
            (
                [quantile.value for quantile in quantiles_by_slot[slot]]
                if slot in quantiles_by_slot
                else None
            )
            for slot in range(len(self.names))
        ]


@dataclass(frozen=True)
class Edges:
    """One feature's bin edges.

    ``reported`` holds the edges shown in the output, and ``cuts`` the inclusive upper bound of
    every bin except the last.
    """

    reported: Sequence[float | None]
    cuts: Sequence[float]

    @classmethod
    def between(cls, points: Iterable[float]) -> "Edges":
        """Build right-closed bins between the distinct ``points``. One point yields one bin."""
        edges = sorted(set(points))
        return cls(edges * 2 if len(edges) == 1 else edges, edges[1:-1])

    @classmethod
    def equal_width(
        cls, low: float, high: float, num_bins: int, upper_included: bool
    ) -> "Edges":
        """Build ``num_bins`` equal-width bins.

        Values are compared with edges as exact decimals, so 3.6 falls on the edge 6 * 3 / 5.
        """
        start, end = _to_decimal_fraction(low), _to_decimal_fraction(high)
        if start == end:
            start, end = start - Fraction(1, 2), end + Fraction(1, 2)
        edges = [
            start + (end - start) * step / num_bins for step in range(num_bins + 1)
        ]

        def to_inclusive_bound(edge: Fraction) -> float:
            nearest = float(edge)
            rounding_error = _to_decimal_fraction(nearest) - edge
            is_in_bin = rounding_error < 0 or (rounding_error == 0 and upper_included)
            return nearest if is_in_bin else math.nextafter(nearest, -math.inf)

        return cls(
            [float(e) for e in edges], [to_inclusive_bound(e) for e in edges[1:-1]]
        )


def quantile_bins(distribution: Distribution, num_bins: int = BINS) -> DataFrame:
    """Bin by exact quantiles. Duplicate edges are merged, so tied values always share a bin.

    The quantile search already provides cumulative row counts, so no extra pass is needed.
    """
    bins = []
    for slot, (minimum, *quantiles) in exact_quantiles(
        distribution.rows, num_bins
    ).items():
        upper_bounds = (
            sorted({q for q in quantiles if q.value > minimum.value}) or quantiles[-1:]
        )
        for bin_no, (lower, upper) in enumerate(pairwise([minimum, *upper_bounds]), 1):
            edges = lower.value, upper.value
            counts = upper.weight - lower.weight, upper.bad - lower.bad
            bins.append((distribution.names[slot], bin_no, *edges, *counts))
    schema = f"{_BIN_SCHEMA}, weight bigint, bad bigint"
    return create_single_partition_df(distribution.rows.sparkSession, bins, schema)


def sketched_quantile_bins(
    distribution: Distribution, num_bins: int = BINS
) -> DataFrame:
    """Bin by approximate quantiles and the exact min and max, in two passes at any data size."""
    probabilities = [step / num_bins for step in range(1, num_bins)]
    edges = {
        feature.slot: Edges.between([feature.low, *feature.estimates, feature.high])
        for feature in sketched_quantiles(
            distribution.rows, "slot", probabilities
        ).collect()
    }
    return count_rows_per_bin(distribution, edges)


def equal_width_bins(distribution: Distribution, num_bins: int = BINS) -> DataFrame:
    """Compute equal-width bins, capping their number at each feature's distinct value count.

    The first edge is lowered by 0.1% of the range.
    """

    def build_edges(low: float, high: float, num_distinct: int) -> Edges:
        uniform = Edges.equal_width(
            low, high, min(num_bins, num_distinct), upper_included=True
        )
        return Edges([low - (high - low) * 0.001, *uniform.reported[1:]], uniform.cuts)

    # A theta sketch keeps every hash until it is full, so counts up to its size are exact.
    distinct_count_sql = (
        f"theta_sketch_estimate(theta_sketch_agg(value, {num_bins.bit_length() + 4}))"
    )
    ranges = distribution.per_feature(
        low="min(value)", high="max(value)", n=distinct_count_sql
    )
    edges = {
        slot: build_edges(low, high, n) for slot, low, high, n in ranges if low < high
    }
    return count_rows_per_bin(distribution, edges)


def histogram_bins(distribution: Distribution, num_bins: int) -> DataFrame:
    """Compute left-closed, equal-width bins. The last bin includes both edges."""
    edges = {
        slot: Edges.equal_width(low, high, num_bins, upper_included=False)
        for slot, low, high in distribution.per_feature(
            low="min(value)", high="max(value)"
        )
    }
    return count_rows_per_bin(distribution, edges)


def with_bin(values_df: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
    """Add the 0-based ``bin`` index of each ``value``, using the cut points for its ``slot``."""
    bin_index_sql = bin_index("value", "_cuts", max(map(len, cuts), default=0))
    with_cuts_df = values_df.selectExpr(
        "*", f"{by_slot(cuts, 'array<double>')} AS _cuts"
    )
    return with_cuts_df.selectExpr("* EXCEPT (_cuts)", f"{bin_index_sql} AS bin")


def count_rows_per_bin(
    distribution: Distribution, edges: Mapping[int, Edges]
) -> DataFrame:
    """Count the rows in each bin for every slot in ``edges``."""
    bins_df = create_single_partition_df(
        distribution.rows.sparkSession,
        (
            (slot, index, distribution.names[slot], index + 1, lower, upper)
            for slot, feature_edges in edges.items()
            for index, (lower, upper) in enumerate(pairwise(feature_edges.reported))
        ),
        f"slot int, bin int, {_BIN_SCHEMA}",
    )
    cuts = [
        edges[slot].cuts if slot in edges else ()
        for slot in range(len(distribution.names))
    ]
    counts_df = aggregate(
        with_bin(distribution.rows, cuts), ["slot", "bin"], **_SUM_AGGREGATES
    )
    # The counts are small enough to broadcast: at most one row per feature and bin.
    joined_df = bins_df.join(F.broadcast(counts_df), ["slot", "bin"], "left")
    return joined_df.fillna(0, list(_SUM_AGGREGATES)).drop("slot", "bin")


def _to_decimal_fraction(value: float) -> Fraction:
    return Fraction(repr(value))
