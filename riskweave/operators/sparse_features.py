"""Sparse customer features that scale to categorical columns of any cardinality.

Each customer uses only a few categories, so counts are stored in a map that omits zeros. The zeros
are accounted for arithmetically and are only filled in when a result requires them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import (
    MAX_BROADCAST_ROWS,
    aggregate,
    broadcast_if_small,
    can_broadcast,
    materialize,
    create_single_partition_df,
    repartition_if_small,
)
from riskweave.functions.constants import constant
from riskweave.operators.categories import (
    VOCABULARY_ORDER,
    unpivot_categories,
    with_vocabulary_order,
)
from riskweave.operators.customer_totals import (
    ACTIVITY_COLUMNS,
    STATISTICS,
    Category,
    aggregate_totals,
)
from riskweave.operators.feature_set import (
    FeatureSet,
    computed_array_sql,
    feature_array_sql,
)
from riskweave.operators.running_totals import with_rank

FEATURES_PER_PAGE = 1_000
# Keeps the counters plus the totals within the 100-field limit of whole-stage code generation.
MAX_COUNTERS = 64

_STATISTIC_NAMES = constant(list(STATISTICS), "array<string>")
_ENTRIES = f"map_concat(map_from_arrays({_STATISTIC_NAMES}, features), counts)"
_FEATURE = "concat(column_name, '_', category) AS feature"


@dataclass(frozen=True)
class SparseFeatures:
    """Materialized ``rows`` of per-customer statistics (``features``) and a ``counts`` map.

    An extra row aggregates transactions with a null customer ID, because their values and
    timestamps must still be taken into account.
    """

    rows: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "SparseFeatures":
        """Aggregate transactions per customer, with partial aggregation before the shuffle.

        The most frequent categories each get a counter column alongside the totals, so they add no
        rows to the shuffle. Any remaining categories are aggregated separately and joined back.
        """
        # A null-safe join would reshuffle both sides, so use a join key without nulls.
        key = ["customer_id", "is_known"]
        keyed = transactions.withColumn("is_known", F.isnotnull("customer_id"))
        keyed = keyed.fillna("", ["customer_id"])
        values = unpivot_categories(keyed, *key)
        frequent, has_others = _most_frequent_categories(values)
        counters = {
            f"count_{i}": category for i, category in enumerate(frequent.values())
        }
        totals = aggregate_totals(keyed, key, **counters)
        names = constant(list(frequent), "array<string>")
        counts = feature_array_sql(counters)
        counts_map = (
            f"map_filter(map_from_arrays({names}, {counts}), (_, uses) -> uses > 0)"
        )
        if has_others:
            totals = totals.join(
                _other_counts(values, key, list(frequent)), key, "left"
            )
            counts_map = f"map_concat({counts_map}, coalesce(other_counts, map()))"
        rows = repartition_if_small(totals, derived_from=transactions).selectExpr(
            "if(is_known, customer_id, NULL) AS customer_id",
            *ACTIVITY_COLUMNS,
            f"{computed_array_sql(STATISTICS.values())} AS features",
            f"{counts_map} AS counts",
        )
        return cls(materialize(rows))

    @property
    def statistics(self) -> FeatureSet:
        """The statistics and ``counts`` of all customers with a non-null ID."""
        return FeatureSet(self.rows.where("customer_id IS NOT NULL"), tuple(STATISTICS))

    @cached_property
    def customer_count(self) -> int:
        return self.statistics.rows.count()

    def values(self) -> DataFrame:
        """Unpivot statistics and non-zero counts to ``customer_id``, ``feature`` and ``value``.

        Features of the null-customer row are included with null values.
        """
        entries = self.rows.selectExpr(
            "customer_id", f"explode({_ENTRIES}) AS (feature, value)"
        )
        return entries.withColumn(
            "value", F.expr("if(customer_id IS NULL, NULL, value)")
        )

    def as_maps(self) -> DataFrame:
        """Return each customer's statistics and non-zero counts as an ``entries`` feature map."""
        return self.statistics.rows.selectExpr("customer_id", f"{_ENTRIES} AS entries")

    def dictionary(self) -> DataFrame:
        """Return every ``feature`` with its ``feature_no``.

        Statistics come first, followed by the category counts and then the row count.
        """
        *leading, last = STATISTICS
        observed = self.rows.selectExpr(
            "explode(map_keys(counts)) AS feature"
        ).distinct()
        categories = with_vocabulary_order(observed).select(*VOCABULARY_ORDER)
        if can_broadcast(len(collected := categories.take(MAX_BROADCAST_ROWS + 1))):
            names = (*leading, *(row.feature for row in sorted(collected)), last)
            entries = ((name, feature_no) for feature_no, name in enumerate(names, 1))
            return create_single_partition_df(
                self.rows.sparkSession, entries, "feature string, feature_no int"
            )

        ranked = with_rank(categories, [], VOCABULARY_ORDER)
        stat_features = ranked.selectExpr("count(*) AS width").selectExpr(
            "width", f"posexplode({_STATISTIC_NAMES}) AS (slot, feature)"
        )
        feature_no = f"int(slot + 1 + if(feature = '{last}', width, 0)) AS feature_no"
        count_features = ranked.selectExpr(
            "feature", f"int(rank + {len(leading)}) AS feature_no"
        )
        return stat_features.selectExpr("feature", feature_no).unionByName(
            count_features
        )

    def with_zeros(self, features: DataFrame) -> DataFrame:
        """Join each customer's zero-filled ``value`` to every row of materialized ``features``.

        Feature names are hashed into pages of bounded size, and each customer is joined to one page
        at a time.
        """
        num_features = features.count()
        num_pages = max(math.ceil(num_features / FEATURES_PER_PAGE), 1)
        page_expr = f"pmod(hash(feature), {num_pages})"
        names = aggregate(
            features, [F.expr(f"{page_expr} AS page")], names="collect_list(feature)"
        )
        paged = self.statistics.rows.selectExpr(
            "customer_id",
            f"{_ENTRIES} AS entries",
            f"explode(sequence(0, {num_pages - 1})) AS page",
        ).withColumn(
            "entries",
            F.expr(f"map_filter(entries, (feature, _) -> {page_expr} = page)"),
        )
        # The customer's own features come first, so absent ones get null padding, zero-filled below.
        zipped = (
            "arrays_zip(array_union(map_keys(entries), names), map_values(entries))"
        )
        dense = paged.join(broadcast_if_small(names, num_features), "page").selectExpr(
            "customer_id", f"inline_outer({zipped}) AS (feature, value)"
        )
        return dense.fillna(0.0, ["value"]).join(
            broadcast_if_small(features, num_features), "feature"
        )

    def per_customer(self) -> DataFrame:
        """Return one column per statistic and a ``category_counts`` map; missing keys mean zero."""
        wide = self.statistics.keeping("customer_id", "counts").wide()
        return wide.selectExpr("* EXCEPT (counts)", "counts AS category_counts")


def binnable_categories(customers: DataFrame, bins: int) -> list[str]:
    """Return the category features used by at least ``1 / bins`` of the materialized ``customers``.

    For rarer categories, every inner quantile is zero and all customers fall into one bin. The
    result size is at most ``bins`` times the mean number of categories per customer, regardless of
    vocabulary size.
    """
    observed = customers.selectExpr("explode(map_keys(counts)) AS feature")
    user_counts = aggregate(observed, ["feature"], users="count(*)")
    frequent = user_counts.where(
        F.col("users") * bins >= customers.selectExpr("count(*)").scalar()
    )
    with_sort_keys = with_vocabulary_order(frequent).select(*VOCABULARY_ORDER)
    return [row.feature for row in sorted(with_sort_keys.collect())]


def with_category_counts(
    statistics: FeatureSet, categories: Sequence[str]
) -> FeatureSet:
    """Insert the ``counts`` of ``categories`` into the features, before the last statistic."""
    *leading, last = statistics.names
    counts = f"transform({constant(categories, 'array<string>')}, c -> coalesce(counts[c], 0D))"
    values = (
        f"concat(slice(features, 1, {len(leading)}), {counts}, slice(features, -1, 1))"
    )
    rows = statistics.with_values(values).rows.drop("counts")
    return FeatureSet(rows, (*leading, *categories, last))


def _most_frequent_categories(values: DataFrame) -> tuple[dict[str, Category], bool]:
    """Return the categories that get a counter column, by feature name, and whether any remain."""
    counts = aggregate(values, ["column_name", "category"], uses="count(*)")
    # Invalid UTF-8 would not survive a round trip through Python.
    named = counts.selectExpr("*", _FEATURE, "is_valid_utf8(category) AS is_text")
    top = named.sort(F.desc("uses"), "feature").take(MAX_COUNTERS + 1)
    frequent = {
        r.feature: (r.column_name, r.category) for r in top[:MAX_COUNTERS] if r.is_text
    }
    return frequent, len(frequent) < len(top)


def _other_counts(
    values: DataFrame, key: Sequence[str], excluded: list[str]
) -> DataFrame:
    """Count the categories not in ``excluded`` into an ``other_counts`` map per ``key``."""
    remaining = values.selectExpr(*key, _FEATURE).where(
        ~F.col("feature").isin(excluded)
    )
    counts = aggregate(remaining, [*key, "feature"], uses="double(count(*))")
    counts_map = "map_from_entries(collect_list(struct(feature, uses)))"
    return aggregate(counts, key, other_counts=counts_map)
