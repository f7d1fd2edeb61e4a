"""Weight of evidence (WOE): per-bin fitting, feature ranking and feature encoding."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.errors import ModelUnavailableError
from riskweave.execution import (
    aggregate,
    collect_bounded,
    materialize,
    create_single_partition_df,
)
from riskweave.functions.constants import by_slot
from riskweave.functions.numbers import is_finite
from riskweave.operators.binning import BINS, Distribution, quantile_bins, with_bin
from riskweave.operators.feature_set import FeatureSet

MIN_INFORMATION_VALUE = 0.02
MAX_CODED_BINS = 500_000
_EPSILON = 1e-10
_FEATURE_WINDOW = "OVER (PARTITION BY feature)"


def compute_woe_table(bin_counts: DataFrame) -> DataFrame:
    """Compute each bin's class counts, class proportions, WOE and information value term.

    A bin with no bad customers has a WOE of 0, and one with only bad customers about -23. Features
    with fewer than two populated bins are uninformative and are dropped.
    """
    proportions = bin_counts.selectExpr(
        *("feature", "bin_no", "lower_edge", "upper_edge"),
        "weight AS customers",
        "weight - bad AS good",
        "bad",
        f"(weight - bad) / (sum(weight - bad) {_FEATURE_WINDOW} + {_EPSILON}) AS dist_good",
        f"bad / (sum(bad) {_FEATURE_WINDOW} + {_EPSILON}) AS dist_bad",
        f"sum(int(weight > 0)) {_FEATURE_WINDOW} AS populated_bins",
    )
    woe = f"if(bad = 0, 0D, ln(dist_good / dist_bad + {_EPSILON}))"
    return proportions.where("populated_bins > 1").selectExpr(
        "* EXCEPT (populated_bins)",
        f"{woe} AS woe",
        f"(dist_good - dist_bad) * {woe} AS iv_term",
    )


def woe_table(labelled: FeatureSet, num_bins: int = BINS) -> DataFrame:
    """Bin every feature by exact quantiles and return the WOE table."""
    return compute_woe_table(quantile_bins(Distribution.of(labelled), num_bins))


def information_values(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rank the features in ``names`` by their information value in the WOE ``table``."""
    features = create_single_partition_df(
        table.sparkSession, zip(names), "feature string"
    )
    iv_terms = features.unionByName(
        table.select("feature", "iv_term"), allowMissingColumns=True
    )
    iv_totals = aggregate(
        iv_terms,
        ["feature"],
        information_value="coalesce(sum(iv_term), 0D)",
        is_constant="count(iv_term) = 0",
    )
    # This unpartitioned window only processes one row per feature.
    rank = "row_number() OVER (ORDER BY round(information_value, 9) DESC, feature)"
    return iv_totals.selectExpr(
        "*",
        f"information_value > {MIN_INFORMATION_VALUE}D AS selected",
        f"{rank} AS iv_rank",
    )


def filter_by_information_value(
    table: DataFrame, threshold: float = MIN_INFORMATION_VALUE
) -> DataFrame:
    """Filter a WOE ``table`` to features with an information value above ``threshold``."""
    flagged = table.selectExpr(
        "*", f"sum(iv_term) {_FEATURE_WINDOW} > {threshold}D AS selected"
    )
    return flagged.where("selected").drop("selected")


class FeatureCode(NamedTuple):
    """The ascending upper edges of a feature's bins, and each bin's WOE."""

    upper_edges: Sequence[float]
    woes: Sequence[float]

    @property
    def cuts(self) -> Sequence[float]:
        return self.upper_edges[:-1]

    def woe_of(self, value: str) -> str:
        """Build SQL that finds the bin of ``value`` by binary search and returns its WOE."""

        def build_search(low: int, high: int) -> str:
            if low == high:
                return f"{self.woes[low]}D"
            middle = (low + high) // 2
            left = build_search(low, middle)
            right = build_search(middle + 1, high)
            return f"if({value} <= {self.upper_edges[middle]}D, {left}, {right})"

        return f"if({is_finite(value)}, {build_search(0, len(self.woes) - 1)}, 0D)"


_NEUTRAL_ENCODING = FeatureCode((), (0.0,))


@dataclass(frozen=True)
class WoeCoding:
    """A fitted WOE encoder, with bins keyed by feature name.

    New data is encoded with the fitted edges, never its own quantiles, and the outer bins are
    open-ended. Null or infinite values and features without bins get a neutral WOE of 0.
    If ``is_for_coded_input`` is set, the true edges are unknown, so raw features cannot be encoded.
    """

    codes: dict[str, FeatureCode]
    is_for_coded_input: bool = False

    @classmethod
    def from_table(
        cls, table: DataFrame, is_for_coded_input: bool = False
    ) -> "WoeCoding":
        """Load an encoder from any table with a ``feature``, ``upper_edge`` and ``woe`` per bin."""
        rows = collect_bounded(
            table.select("feature", "upper_edge", "woe"), MAX_CODED_BINS, "bins"
        )
        if any(None in row for row in rows):
            raise ModelUnavailableError(
                "a bin lacks its feature, edge or weight of evidence"
            )
        encodings = defaultdict(lambda: FeatureCode([], []))
        for feature, upper_edge, woe in sorted(rows):
            encodings[feature].upper_edges.append(float(upper_edge))
            encodings[feature].woes.append(float(woe))
        return cls(dict(encodings), is_for_coded_input)

    @classmethod
    def fit_selected(
        cls,
        labelled: FeatureSet,
        num_bins: int = BINS,
        threshold: float = MIN_INFORMATION_VALUE,
    ) -> "WoeCoding":
        """Fit all features against the label and keep the informative ones."""
        return cls.from_table(
            filter_by_information_value(woe_table(labelled, num_bins), threshold)
        )

    @classmethod
    def of_coded(cls, encoded: FeatureSet) -> "WoeCoding":
        """Build an identity encoder for encoded features, assuming few distinct WOE values."""
        woes = encoded.long("woe").select("feature", "woe").dropna().distinct()
        return cls.from_table(
            woes.withColumn("upper_edge", F.col("woe")), is_for_coded_input=True
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (name, *entry)
            for name, encoding in self.codes.items()
            for entry in zip(*encoding)
        )
        return create_single_partition_df(
            spark, rows, "feature string, upper_edge double, woe double"
        )

    def of(self, names: Sequence[str]) -> list[FeatureCode]:
        return [self.codes.get(name, _NEUTRAL_ENCODING) for name in names]

    def transform(self, features: FeatureSet) -> FeatureSet:
        """Replace every value with the WOE of its bin."""
        return features.mapped(
            lambda name, value: self.codes.get(name, _NEUTRAL_ENCODING).woe_of(value)
        )

    def transform_selected(self, features: FeatureSet) -> FeatureSet:
        """Select and encode only the features that have fitted bins."""
        return self.transform(
            features.select([n for n in features.names if n in self.codes])
        )

    def with_woe(self, values: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add ``woe`` to long-format rows with a ``value`` and a ``slot`` index into ``names``."""
        encodings = self.of(names)
        woes = by_slot([encoding.woes for encoding in encodings], "array<double>")
        binned = with_bin(values, [encoding.cuts for encoding in encodings])
        return binned.selectExpr(
            "*", f"if({is_finite('value')}, {woes}[bin], 0D) AS woe"
        )


def encode_out_of_fold(labelled: FeatureSet, num_folds: int) -> DataFrame:
    """Encode each row's features with bins and WOE values fitted without the row's ``fold``.

    Values are counted once per fold. Each (held-out fold, feature) pair gets its own slot, so all
    fits share the same passes over these counts.
    """
    num_features = len(labelled.names)
    slot_names = tuple(
        f"{fold}:{name}" for fold in range(1, num_folds + 1) for name in labelled.names
    )
    other_folds = F.expr(f"explode(array_remove(sequence(1, {num_folds}), fold))")
    distribution = Distribution.of(labelled).rows
    counts = aggregate(
        distribution, ["fold", "slot", "value"], weight="sum(weight)", bad="sum(bad)"
    )
    training = materialize(counts).withColumn("left_out", other_folds)
    training = training.withColumn(
        "slot", F.expr(f"(left_out - 1) * {num_features} + slot")
    )
    encoder = WoeCoding.from_table(
        compute_woe_table(quantile_bins(Distribution(training, slot_names)))
    )
    values = labelled.long("value").withColumn(
        "slot", F.expr(f"(fold - 1) * {num_features} + slot")
    )
    return encoder.with_woe(values, slot_names)


def population_drift(
    encoder: WoeCoding, fitted: FeatureSet, scored: FeatureSet
) -> DataFrame:
    """Measure the distribution drift from ``fitted`` to ``scored`` for each binned feature.

    Returns the population stability index (PSI) and the largest difference in bin proportions.
    Both metrics are null if ``scored`` is empty.
    """
    names = [name for name in scored.names if name in encoder.codes]
    encodings = encoder.of(names)

    def unpivot(features: FeatureSet, is_scored: int) -> DataFrame:
        return (
            features.select(names)
            .keeping()
            .by_slot()
            .withColumn("scored", F.lit(is_scored))
        )

    def proportion_sql(count_col: str) -> str:
        return f"try_divide({count_col}, sum({count_col}) OVER (PARTITION BY slot))"

    binned = with_bin(
        unpivot(fitted, 0).unionByName(unpivot(scored, 1)), [e.cuts for e in encodings]
    )
    counts = aggregate(
        binned, ["slot", "bin"], fitted="sum(1 - scored)", scored="sum(scored)"
    )
    expected = f"coalesce({proportion_sql('fitted')}, 0)"
    actual = proportion_sql("scored")
    drift = aggregate(
        counts.selectExpr("slot", f"{expected} AS p", f"{actual} AS r"),
        ["slot"],
        stability_index="sum(if(p > 0 AND r > 0, (r - p) * ln(r / p), 0)) FILTER (WHERE r >= 0)",
        max_share_gap="max(abs(r - p))",
    )
    features = create_single_partition_df(
        drift.sparkSession,
        ((slot, name, len(encodings[slot].woes)) for slot, name in enumerate(names)),
        "slot int, feature string, bins int",
    )
    # Safe to broadcast: drift has at most one row per feature.
    return features.join(F.broadcast(drift), "slot", "left").drop("slot")
