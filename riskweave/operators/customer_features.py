"""Model input features: a fixed set of statistics, plus counts of selected category values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.errors import ModelMismatchError
from riskweave.functions.numbers import round_to_six_decimals
from riskweave.operators.customer_totals import (
    ACTIVITY_COLUMNS,
    STATISTICS,
    Category,
    customer_totals,
)
from riskweave.operators.feature_set import FeatureSet, computed_array_sql
from riskweave.schemas import CATEGORY_COLUMNS, built_name


def build_customer_features(
    transactions: DataFrame, names: Sequence[str]
) -> FeatureSet:
    """Build the named features per customer, plus ``last_start``, ``frequency`` and ``monetary``.

    Uses a single aggregation with one counter per requested category, so it supports streaming.
    Use ``SparseFeatures`` to get every feature present in the transactions.
    """
    categories = {
        f"count_{slot}": _parse_category_feature(name)
        for slot, name in enumerate(names)
        if name not in STATISTICS
    }
    features_expr = computed_array_sql(
        [STATISTICS.get(name, f"count_{slot}") for slot, name in enumerate(names)]
    )
    totals_df = customer_totals(transactions, **categories)
    features_df = totals_df.selectExpr(
        "customer_id", *ACTIVITY_COLUMNS, f"{features_expr} AS features"
    )
    return FeatureSet(features_df, tuple(names))


def round_features(features: FeatureSet) -> FeatureSet:
    """Round statistics, as floating-point error could push them across a bin edge or threshold."""
    return features.mapped(
        lambda name, value: (
            round_to_six_decimals(value) if name in STATISTICS else value
        )
    )


def _parse_category_feature(feature: str) -> Category:
    name = built_name(feature)
    for column in CATEGORY_COLUMNS:
        if name.startswith(f"{column}_"):
            return column, name.removeprefix(f"{column}_")
    raise ModelMismatchError(
        f"The feature {feature!r} cannot be computed from transactions."
    )
