"""Compute running totals over groups that are too large for one task.

A window would put each group, such as a class or a model, in one task. Instead, rows are
range-partitioned into slices; each is summed independently and offset by the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.execution import aggregate, materialize, get_small_table_parallelism

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def with_slice_id(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into task-sized slices and add the partition ID as ``SLICE_COLUMN``."""
    partition_args = (
        [num_partitions] if (num_partitions := get_small_table_parallelism(df)) else []
    )
    partitioned_df = df.repartitionByRange(*partition_args, *group_cols, *order)
    return partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_running`` (up to and including the row) and ``<measure>_total`` per group.

    ``order`` must be unique within each group.
    """
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced_df = materialize(with_slice_id(df, group_cols, order))
    num_slices = 1 + (sliced_df.agg(F.max(SLICE_COLUMN)).first()[0] or 0)
    partition_cols = [SLICE_COLUMN, *group_cols]

    slice_window = Window.partitionBy(*partition_cols).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        f"{measure}_running": F.sum(measure).over(running_window)
        for measure in measures
    }
    sums |= {
        f"{measure}_total": F.sum(measure).over(full_window) for measure in measures
    }
    if num_slices <= 1:
        return sliced_df.withColumns(sums).drop(SLICE_COLUMN)

    summed_df = sliced_df.repartitionById(num_slices, SLICE_COLUMN).withColumns(
        {**sums, "_piece": F.struct(*partition_cols)}
    )
    offsets_df = F.broadcast(_slice_offsets(sliced_df, group_cols, measures))
    return summed_df.join(offsets_df, "_piece", "left").selectExpr(
        *(f"`{column}`" for column in df.columns),
        *(f"{name} + coalesce({name}_carry, 0) AS {name}" for name in sums),
    )


def with_rank(df: DataFrame, group_cols: Sequence[str], order: SortOrder) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``."""
    totals_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order, ["_row"]
    )
    renames = {"_row_running": "rank", "_row_total": "group_size"}
    return totals_df.withColumnsRenamed(renames).drop("_row")


def _slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute, per slice and group, the group's totals in preceding slices and in all other slices.

    Only a slice's first and last group can span slices, so there are at most two rows per slice.
    """
    subtotals_df = aggregate(
        sliced_df, [SLICE_COLUMN, *group_cols], **{m: f"sum({m})" for m in measures}
    )
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        F.struct(SLICE_COLUMN, *group_cols).alias("_piece"),
        *(
            F.sum(m).over(preceding_window).alias(f"{m}_running_carry")
            for m in measures
        ),
        *(
            (F.sum(m).over(full_window) - F.col(m)).alias(f"{m}_total_carry")
            for m in measures
        ),
        F.count("*").over(full_window).alias("_slices"),
    )
    return offsets_df.where("_slices > 1")
