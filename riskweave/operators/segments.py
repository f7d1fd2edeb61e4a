"""Segment customers with k-means and label the high-risk segment."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import (
    aggregate,
    collect_bounded,
    materialize,
    create_single_partition_df,
)
from riskweave.functions.constants import by_slot, constant
from riskweave.operators.rfm import MEASURES
from riskweave.schemas import DOUBLE, LABEL, LONG, struct

log = logging.getLogger(__name__)

MAX_CENTRES = 256
MAX_ITERATIONS = 300
_SCALES = tuple(f"{measure}_scale" for measure in MEASURES)

Point = tuple[float, ...]


@dataclass(frozen=True)
class Centres:
    """Cluster centres sorted by ascending ``ids``, each with its own scale for every measure."""

    ids: tuple[int, ...]
    positions: tuple[Point, ...]
    scales: tuple[Point, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Centres":
        centres_df = df.select("cluster_id", F.array(*MEASURES), F.array(*_SCALES))
        rows = sorted(collect_bounded(centres_df, MAX_CENTRES, "segment centres"))
        return cls(
            ids=tuple(row[0] for row in rows),
            positions=tuple(tuple(row[1]) for row in rows),
            scales=tuple(tuple(row[2]) for row in rows),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (i, *position, *scale)
            for i, position, scale in zip(self.ids, self.positions, self.scales)
        )
        double_fields = dict.fromkeys((*MEASURES, *_SCALES), DOUBLE)
        return create_single_partition_df(
            spark, rows, struct(cluster_id=LONG, **double_fields)
        )

    def with_distances(self, customers: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of each customer's squared, scaled distances to the centres."""
        flattened = [
            x
            for position, scale in zip(self.positions, self.scales)
            for x in (*position, *scale)
        ]
        # Pass the centres as a column so the generated code stays the same and is compiled once.
        centres_expr = constant(
            [flattened] if flattened else [], "array<array<double>>"
        )
        return customers.selectExpr(
            "*", f"explode({centres_expr}) AS centres"
        ).selectExpr(
            "* EXCEPT (centres)",
            f"{_squared_distances_sql(len(self.ids))} AS {output_col}",
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster_id``, the lowest on ties, and ``squared_distance``."""
        return self.with_distances(customers, "distances").selectExpr(
            "* EXCEPT (distances)",
            f"{by_slot(self.ids, 'bigint', _nearest_centre_sql('distances'))} AS cluster_id",
            "array_min(distances) AS squared_distance",
        )


@dataclass(frozen=True)
class Assignment:
    """The result of one k-means iteration for a set of ``centres``.

    ``moved`` holds the updated centres, with each non-empty cluster at its members' mean.
    ``switched`` counts the customers whose nearest centre changed since the previous iteration.
    """

    centres: Centres
    moved: Centres
    sizes: tuple[int, ...]
    squared_distances: tuple[float, ...]
    switched: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return each segment's number of ``customers`` and its updated centre."""
        segments = zip(self.moved.ids, self.sizes, self.moved.positions)
        return create_single_partition_df(
            spark,
            ((cluster_id, size, *mean) for cluster_id, size, mean in segments),
            struct(cluster_id=LONG, customers=LONG, **dict.fromkeys(MEASURES, DOUBLE)),
        )


def run_kmeans_iteration(
    customers: DataFrame, previous_centres: Centres, centres: Centres
) -> Assignment:
    """Run one k-means iteration over materialized ``customers``.

    Previous assignments are recomputed from ``previous_centres`` rather than persisted, so an
    iteration writes nothing and shuffles one row per task and centre.
    """
    summary_df = aggregate(
        centres.with_distances(
            previous_centres.with_distances(customers, "before"), "now"
        ),
        [F.expr(f"{_nearest_centre_sql('now')} AS nearest")],
        size="count(*)",
        mean=f"array({', '.join(f'avg({measure})' for measure in MEASURES)})",
        spread="sum(array_min(now))",
        switched=f"sum(int({_nearest_centre_sql('before')} != {_nearest_centre_sql('now')}))",
    )
    stats_by_centre = {row.nearest: row for row in summary_df.collect()}
    rows = [stats_by_centre.get(index) for index in range(len(centres.ids))]
    means = (
        tuple(row.mean) if row else position
        for row, position in zip(rows, centres.positions)
    )
    return Assignment(
        centres,
        moved=replace(centres, positions=tuple(means)),
        sizes=tuple(row.size if row else 0 for row in rows),
        squared_distances=tuple(row.spread if row else 0.0 for row in rows),
        switched=sum(row.switched for row in rows if row),
    )


def refine_centres(customers: DataFrame, centres: Centres) -> Assignment:
    """Run k-means on materialized ``customers`` until convergence or ``MAX_ITERATIONS``."""
    assignment = run_kmeans_iteration(customers, centres, centres)
    for _ in range(MAX_ITERATIONS - 1):
        assignment = run_kmeans_iteration(
            customers, assignment.centres, assignment.moved
        )
        if not assignment.switched:
            break
    return assignment


def segment_profile(
    members_df: DataFrame, within: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute each non-empty segment's size, unscaled means, risk score and label.

    The high-risk segment is the least engaged: high recency, low frequency and low monetary value.
    It is selected separately for each group of the ``within`` columns. If ``weight`` is given, each
    input row holds the mean measures of that many members.
    """
    means = {f"mean_{m}": f"sum({weight} * {m}) / sum({weight})" for m in MEASURES}
    weighted_df = members_df.where(f"{weight} > 0")
    segments_df = aggregate(
        weighted_df, [*within, "cluster_id"], customers=f"sum({weight})", **means
    )
    scored_df = segments_df.selectExpr(
        "*", "mean_recency - mean_frequency - mean_monetary AS risk_score"
    )
    # Each window partition has at most MAX_CENTRES rows.
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    rank = (
        f"row_number() OVER ({partition_clause} ORDER BY risk_score DESC, cluster_id)"
    )
    return scored_df.selectExpr("*", f"int({rank} = 1) AS {LABEL}")


def with_label(members_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Add each member's segment label from the output of ``segment_profile``."""
    segments = collect_bounded(profile_df, MAX_CENTRES, "segments")
    for segment in segments:
        log.info("Segment %s", segment.asDict())
    high_risk_ids = [segment.cluster_id for segment in segments if segment[LABEL]]
    return members_df.withColumn(
        LABEL, F.col("cluster_id").isin(high_risk_ids).cast("int")
    )


def label_migration(members_df: DataFrame) -> DataFrame:
    """Count customers by risk state transition between consecutive monthly snapshots.

    Segment transitions are aggregated first, and the monthly labels derived from that small table.
    """
    # Each window partition has one row per snapshot.
    previous_cluster = (
        "lag(cluster_id) OVER (PARTITION BY customer_id ORDER BY snapshot)"
    )
    transitions_df = aggregate(
        members_df.selectExpr("*", f"{previous_cluster} AS earlier_id"),
        ["snapshot", "snapshot_month", "earlier_id", "cluster_id"],
        moved="count(*)",
        **{measure: f"avg({measure})" for measure in MEASURES},
    )
    transitions_df = materialize(transitions_df)
    high_risk_df = segment_profile(
        transitions_df, within=["snapshot"], weight="moved"
    ).where(f"{LABEL} = 1")
    current_df = high_risk_df.selectExpr("snapshot", "cluster_id AS riskiest")
    previous_df = high_risk_df.selectExpr(
        "snapshot + 1 AS snapshot", "cluster_id AS earlier_riskiest"
    )
    states_df = (
        transitions_df.join(current_df, "snapshot")
        .join(previous_df, "snapshot", "left")
        .selectExpr(
            "*",
            "decode(earlier_id, NULL, 'new', earlier_riskiest, 'high', 'other') AS from_state",
            "if(cluster_id = riskiest, 'high', 'other') AS to_state",
        )
    )
    return aggregate(
        states_df, ["snapshot_month", "from_state", "to_state"], customers="sum(moved)"
    )


def _squared_distances_sql(num_centres: int) -> str:
    """Build SQL for the squared, scaled distance to each centre.

    The ``centres`` array holds each centre's position followed by its scales.
    """
    num_dims = len(MEASURES)

    def squared_diff(index: int, measure: str) -> str:
        return f"pow((double({measure}) - centres[{index}]) / centres[{index + num_dims}], 2D)"

    distances = (
        " + ".join(
            squared_diff(2 * num_dims * centre + axis, m)
            for axis, m in enumerate(MEASURES)
        )
        for centre in range(max(num_centres, 1))
    )
    return f"array({', '.join(distances)})"


def _nearest_centre_sql(distances: str) -> str:
    return f"array_position({distances}, array_min({distances})) - 1"
