"""Stratified splits and folds with exact class proportions.

Only customer IDs are ranked, which yields a few boundary IDs per class. A column expression then
assigns each row by comparing it with those boundaries, so the features are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, collect_bounded
from riskweave.functions.constants import constant
from riskweave.operators.running_totals import with_rank
from riskweave.schemas import LABEL, SEED

FOLDS = 5
TEST_PERCENT = 20
_MAX_CLASSES = 100


def stratified_split_column(
    customers: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> Column:
    """Return a column assigning ``test_percent`` of each class to ``test``, the rest to ``train``.

    The test size is rounded to the nearest row. Sampling uses a seeded hash of the unique
    ``customer_id``, so the split does not depend on row order or partitioning.
    """
    train_start_rank = f"array((group_size * {test_percent} + 50) div 100 + 1)"
    block_index = _block(customers, f"xxhash64({seed}, customer_id)", train_start_rank)
    return F.expr(f"if({block_index} = 0, 'test', 'train')")


def stratified_fold_column(customers: DataFrame, num_folds: int = FOLDS) -> Column:
    """Return a column with each row's 1-based fold number.

    Each class is ordered by ``customer_id`` and split into near-equal blocks, larger blocks first.
    """
    start_rank = (
        f"k * (group_size div {num_folds}) + least(k, group_size % {num_folds}) + 1"
    )
    start_ranks = f"transform(sequence(1, {num_folds - 1}), k -> {start_rank})"
    return F.expr(f"{_block(customers, '0L', start_ranks)} + 1")


def require_both_classes(customers: DataFrame, at_least: int = 1) -> int:
    """Validate the labels and return the number of customers.

    Raises ``ValueError`` if any label is not 0 or 1, or a class has fewer than ``at_least`` rows.
    """
    counts = customers.selectExpr(
        "count(*)", f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    )
    [(total, good, bad)] = counts.collect()
    if min(good, bad) < at_least or good + bad < total:
        raise ValueError(
            f"Training needs {LABEL} to be 0 or 1, with at least {at_least} of each; "
            f"found {good} good, {bad} bad and {total - good - bad} other customers."
        )
    return total


def _block(customers: DataFrame, sort_key: str, start_ranks: str) -> str:
    """Build SQL for a row's block index: the number of ``start_ranks`` at or below its rank.

    Rows are ranked within their class by ``sort_key`` and then by customer ID.
    """
    order_by = ["draw", "customer_id"]
    keyed = customers.selectExpr(
        f"int({LABEL}) AS class", f"{sort_key} AS draw", "customer_id"
    )
    start_rows = with_rank(keyed, ["class"], order_by).where(
        f"array_contains({start_ranks}, rank)"
    )
    collect_expr = "collect_list(struct(class, draw, customer_id))"
    per_class = aggregate(start_rows, ["class"], firsts=collect_expr)
    classes = collect_bounded(per_class, _MAX_CLASSES, "classes")
    boundaries = constant(
        [boundary.asDict() for row in classes for boundary in row.firsts],
        "array<struct<class: int, draw: bigint, customer_id: string>>",
    )
    is_reached = (
        f"if(b.draw = {sort_key}, b.customer_id <= customer_id, b.draw < {sort_key})"
    )
    return f"size(filter({boundaries}, b -> b.class = {LABEL} AND {is_reached}))"
