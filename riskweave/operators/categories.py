"""Category vocabulary fitting and sparse one-hot encoding, for vocabularies of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, can_broadcast
from riskweave.operators.running_totals import with_rank
from riskweave.schemas import CATEGORY_COLUMNS

SLOT_COLUMNS = {
    "provider_id": "provider_slot",
    "product_id": "product_slot",
    "product_category": "category_slot",
    "channel_id": "channel_slot",
    "pricing_strategy": "pricing_slot",
}
# Sort by column, then by code point; pricing strategies are sorted numerically.
VOCABULARY_ORDER = ("column_no", "as_number", "feature")
# A value is frequent if it occurs in more than 1 / MAX_FREQUENT_VALUES of its column's rows.
MAX_FREQUENT_VALUES = 100_000


def unpivot_categories(transactions: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one ``(column_name, category)`` row per transaction and non-null category column.

    Uses ``stack`` because, unlike ``unpivot``, it preserves Spark's partitioning information.
    """
    stack_args = ", ".join(
        f"'{column}', string({column})" for column in CATEGORY_COLUMNS
    )
    stack_expr = (
        f"stack({len(CATEGORY_COLUMNS)}, {stack_args}) AS (column_name, category)"
    )
    unpivoted_df = transactions.select(*keep, F.expr(stack_expr))
    return unpivoted_df.where("category IS NOT NULL")


def category_counts(transactions: DataFrame) -> DataFrame:
    """Count ``transactions`` per category value, adding ``feature`` and ``VOCABULARY_ORDER``.

    Pre-aggregating by value combination takes one lookup per transaction instead of five.
    """
    combinations_df = aggregate(transactions, CATEGORY_COLUMNS, uses="count(*)")
    unpivoted_df = unpivot_categories(combinations_df, "uses")
    counts_df = aggregate(
        unpivoted_df, ["column_name", "category"], transactions="sum(uses)"
    )
    features_df = counts_df.selectExpr(
        "*", "concat(column_name, '_', category) AS feature"
    )
    return with_vocabulary_order(features_df)


def with_vocabulary_order(features: DataFrame) -> DataFrame:
    """Add the ``VOCABULARY_ORDER`` sort columns, derived from the category name in ``feature``."""
    cases = (
        f"WHEN startswith(feature, '{c}_') THEN {i}"
        for i, c in enumerate(CATEGORY_COLUMNS)
    )
    strategy_expr = "int(substring_index(feature, '_', -1))"
    return features.selectExpr(
        "*",
        f"CASE {' '.join(cases)} END AS column_no",
        f"if(startswith(feature, 'pricing_strategy_'), {strategy_expr}, 0) AS as_number",
    )


def fit_vocabulary(transactions: DataFrame) -> DataFrame:
    """Return each category value with its ``feature`` name, zero-based ``slot`` and row count."""
    return with_rank(category_counts(transactions), [], VOCABULARY_ORDER).selectExpr(
        "column_name", "category", "feature", "int(rank - 1) AS slot", "transactions"
    )


def one_hot_encode(transactions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each category column's slot in a materialized ``vocabulary``, and its size as ``width``.

    Null and out-of-vocabulary values get a null slot.
    """
    totals_df = aggregate(
        vocabulary, ["column_name"], entries="count(*)", uses="sum(transactions)"
    )
    column_stats = {
        column: (size, row_count) for column, size, row_count in totals_df.collect()
    }
    encoded_df = transactions
    for column in CATEGORY_COLUMNS:
        vocab_df = vocabulary.where(f"column_name = '{column}'")
        encoded_df = _with_slot(
            encoded_df, column, vocab_df, *column_stats.get(column, (0, 0))
        )
    return encoded_df.withColumn(
        "width", F.lit(sum(size for size, _ in column_stats.values()))
    )


def _with_slot(
    df: DataFrame, column: str, vocab_df: DataFrame, size: int, row_count: int
) -> DataFrame:
    """Join one column to its vocabulary, which has ``size`` entries covering ``row_count`` rows."""
    slot_column = SLOT_COLUMNS[column]

    def join_vocabulary(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.selectExpr("category AS _category", f"slot AS {slot_column}")
        return left.join(right, F.expr(f"string({column}) = _category"), "left").drop(
            "_category"
        )

    if can_broadcast(size):
        return join_vocabulary(df, F.broadcast(vocab_df))
    # Avoid skew: frequent values are few enough to broadcast; the rest are too rare to be hot keys.
    frequent_df = vocab_df.where(
        F.col("transactions") > row_count / MAX_FREQUENT_VALUES
    )
    joined_df = join_vocabulary(df, F.broadcast(frequent_df))
    is_rare = F.isnull(slot_column) & F.isnotnull(column)
    return joined_df.where(~is_rare).unionByName(
        join_vocabulary(joined_df.where(is_rare).drop(slot_column), vocab_df)
    )
