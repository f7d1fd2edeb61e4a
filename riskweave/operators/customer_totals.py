"""Per-customer totals and the statistics derived from them.

Totals are mergeable aggregates: counts, sums, minimums and maximums. Batch, streaming and
incremental jobs all maintain the same totals and derive statistics from them in the same way. Spark
partially aggregates them before the shuffle, so even a customer with a third of all rows shuffles
only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.execution import aggregate
from riskweave.functions.constants import string_literal
from riskweave.functions.numbers import sum_or_zero
from riskweave.functions.times import CALENDAR_FIELDS
from riskweave.schemas import TRANSACTION

# Map each statistic name prefix to its source column.
_MONETARY_COLUMNS = {"amount": "amount", "value": "txn_value"}
_CALENDAR_COLUMNS = {
    "hour": "hour_of_day",
    "day": "day_of_month",
    "month": "month_of_year",
    "weekday": "day_of_week",
    "dayofyear": "day_of_year",
}

# A category column's name and one of its values, as a string.
Category = tuple[str, str]


def _totals() -> dict[str, str]:
    exprs = {
        "row_count": "count(*)",
        "time_count": "count(start_time)",
        "time_max": "max(start_time)",
        "fraud_count": "count(fraud_result)",
        "fraud_total": sum_or_zero("fraud_result"),
    }
    for prefix, column in _MONETARY_COLUMNS.items():
        exprs[f"{prefix}_count"] = f"count({column})"
        exprs[f"{prefix}_total"] = sum_or_zero(column)
        exprs[f"{prefix}_min"] = f"min({column})"
        exprs[f"{prefix}_max"] = f"max({column})"
        exprs[f"{prefix}_scatter"] = f"coalesce(var_pop({column}) * count({column}), 0)"
    for prefix, column in _CALENDAR_COLUMNS.items():
        exprs[f"{prefix}_total"] = sum_or_zero(column)
        exprs[f"{prefix}_squares"] = sum_or_zero(f"{column} * {column}")
    return exprs


def _build_statistic_exprs() -> dict[str, str]:
    exprs = {}
    for prefix in _MONETARY_COLUMNS:
        std = f"sqrt({prefix}_scatter / ({prefix}_count - 1))"
        exprs[f"{prefix}_sum"] = f"{prefix}_total"
        exprs[f"{prefix}_mean"] = f"{prefix}_total / greatest({prefix}_count, 1)"
        exprs[f"{prefix}_std"] = f"if({prefix}_min < {prefix}_max, {std}, 0)"
        exprs[f"{prefix}_min"] = f"coalesce({prefix}_min, 0)"
        exprs[f"{prefix}_max"] = f"coalesce({prefix}_max, 0)"
    for prefix in _CALENDAR_COLUMNS:
        # Integer deviations from the rounded mean are exact, avoiding catastrophic cancellation.
        mean = f"{prefix}_total / greatest(time_count, 1)"
        rounded_mean = f"floor({mean} + 0.5D)"
        sum_dev = f"({prefix}_total - {rounded_mean} * time_count)"
        sum_sq_dev = f"{prefix}_squares - {rounded_mean} * ({prefix}_total + {sum_dev})"
        variance = f"({sum_sq_dev} - pow({sum_dev}, 2) / time_count) / (time_count - 1)"
        exprs[f"{prefix}_mean"] = mean
        exprs[f"{prefix}_std"] = f"if(time_count > 1, sqrt({variance}), 0)"
    exprs["fraudresult_sum"] = "double(fraud_total)"
    exprs["fraudresult_mean"] = "fraud_total / greatest(fraud_count, 1)"
    exprs["transaction_count"] = "double(row_count)"
    return exprs


_TOTALS = _totals()
# SQL expressions that derive the 23 statistics from the totals. Undefined statistics default to 0.
STATISTICS = _build_statistic_exprs()
ACTIVITY_COLUMNS = (
    "time_max AS last_start",
    "row_count AS frequency",
    "value_total AS monetary",
)


def aggregate_totals(
    transactions: DataFrame, keys: Sequence[str], **categories: Category
) -> DataFrame:
    """Compute totals grouped by ``keys``. Supports streaming DataFrames.

    Each entry in ``categories`` adds a column that counts the rows in that category.
    """
    count_exprs = {
        name: _category_count_expr(*category) for name, category in categories.items()
    }
    calendar_exprs = (f"{expr} AS {name}" for name, expr in CALENDAR_FIELDS.items())
    return aggregate(
        transactions.selectExpr("*", *calendar_exprs), keys, **_TOTALS, **count_exprs
    )


def customer_totals(transactions: DataFrame, **categories: Category) -> DataFrame:
    """Compute totals per customer, excluding transactions with a null ``customer_id``."""
    return aggregate_totals(
        transactions.where("customer_id IS NOT NULL"), ["customer_id"], **categories
    )


def merge_totals(partial_totals: DataFrame, key: str) -> DataFrame:
    """Merge partial totals into one row per ``key``. Expects only a few input rows per key."""

    def merge_sql(name: str) -> str:
        prefix, _, suffix = name.rpartition("_")
        if suffix != "scatter":
            return f"{suffix if suffix in ('min', 'max') else 'sum'}({name})"
        # Parallel variance: add each partial mean's squared deviation from the overall mean,
        # weighted by its count (Chan et al., 1979).
        delta = f"try_divide({prefix}_total, {prefix}_count) - {prefix}_mean"
        return f"sum({name} + coalesce({prefix}_count * pow({delta}, 2), 0))"

    window = f"OVER (PARTITION BY {key})"
    mean_exprs = (
        f"try_divide(sum({n}_total) {window}, sum({n}_count) {window}) AS {n}_mean"
        for n in _MONETARY_COLUMNS
    )
    return aggregate(
        partial_totals.selectExpr("*", *mean_exprs),
        [key],
        **{n: merge_sql(n) for n in _TOTALS},
    )


def statistics(totals_df: DataFrame) -> DataFrame:
    """Derive each customer's 23 spending, timing and fraud statistics from the totals."""
    select_exprs = [f"{expr} AS {name}" for name, expr in STATISTICS.items()]
    return totals_df.selectExpr("customer_id", *select_exprs)


def _category_count_expr(column: str, value: str) -> str:
    typed_literal = f"CAST({string_literal(value)} AS {TRANSACTION[column].dataType.simpleString()})"
    return f"count(*) FILTER (WHERE {column} = {typed_literal})"
