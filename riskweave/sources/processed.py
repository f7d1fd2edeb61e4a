"""The processed training table, written by the feature build and read by training."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskweave.execution import run_in_parallel
from riskweave.operators.binning import BINS
from riskweave.operators.feature_set import FeatureSet, column_names
from riskweave.operators.woe import WoeCoding
from riskweave.schemas import DOUBLE, INT, LABEL, STRING, struct
from riskweave.sources.csv_files import STRICT_CSV_OPTIONS
from riskweave.sources.releases import Release

log = logging.getLogger(__name__)

# These options let any customer ID round-trip through CSV, even if it contains line breaks.
_CSV_OPTIONS = {**STRICT_CSV_OPTIONS, "multiLine": True, "lineSep": "\n"}


@dataclass(frozen=True)
class ProcessedTable:
    """Labelled customers with selected WoE features (``coded``) and their encoding (``coding``)."""

    coded: FeatureSet
    coding: WoeCoding

    @classmethod
    def fit(cls, labelled: FeatureSet, bins: int = BINS) -> "ProcessedTable":
        """Fit weight-of-evidence bins for all features and encode the informative ones."""
        encoding = WoeCoding.fit_selected(labelled, bins)
        encoded = encoding.transform_selected(labelled)
        log.info(
            "Selected features, out of %d: %s",
            len(labelled.names),
            ", ".join(encoded.names),
        )
        return cls(encoded, encoding)

    @classmethod
    def read(cls, release: Release) -> "ProcessedTable":
        """Read the processed CSV, deriving its schema from the release's selected features."""
        if "selected_features" not in release.notes:
            raise FileNotFoundError(f"{release.folder} holds no processed table.")
        feature_names = tuple(release.notes["selected_features"])
        header = ["customer_id", *column_names(feature_names), LABEL]
        df = _read_csv(
            release.spark, release.path("processed"), header, _CSV_OPTIONS
        ).rows
        return cls(
            FeatureSet(df, feature_names),
            WoeCoding.from_table(release.read("woe_bins")),
        )

    @classmethod
    def read_foreign(cls, spark: SparkSession, path: str) -> "ProcessedTable":
        """Read an externally produced CSV containing an ID, encoded features and a label.

        Its bins are unknown, so models trained on it expect pre-encoded features.
        """
        header = spark.read.options(**STRICT_CSV_OPTIONS).csv(path).columns
        if len(header) < 2 or header[-1] != LABEL:
            raise ValueError(
                f"The header at {path} must start with an id and end with {LABEL}."
            )
        encoded = _read_csv(spark, path, header, STRICT_CSV_OPTIONS)
        return cls(encoded, WoeCoding.of_coded(encoded))

    def write(self, release: Release) -> None:
        """Write the table as CSV with a header, along with its WoE bins and feature list."""
        wide_df = self.coded.wide().selectExpr(
            "customer_id", *column_names(self.coded.names), LABEL
        )
        run_in_parallel(
            release.spark,
            lambda: wide_df.write.options(**_CSV_OPTIONS).csv(
                release.path("processed")
            ),
            lambda: release.write("woe_bins", self.coding.to_table(release.spark)),
            lambda: release.write("selected_features", self.coded.dictionary()),
        )
        release.notes["selected_features"] = self.coded.names

    def long(self, *extra_columns: str) -> DataFrame:
        """Unpivot to long format, with one row per customer and selected feature."""
        return self.coded.long("woe").select(
            "customer_id", "feature", "woe", *extra_columns, LABEL
        )


def _read_csv(
    spark: SparkSession, path: str, header: list[str], options: dict
) -> FeatureSet:
    id_column, *feature_columns, _ = header
    schema = struct(
        **{id_column: STRING},
        **dict.fromkeys(feature_columns, DOUBLE),
        is_high_risk=INT,
    )
    raw_df = spark.read.schema(schema).options(**options).csv(path)
    customers_df = raw_df.withColumnRenamed(id_column, "customer_id").fillna("")
    return FeatureSet.from_columns(
        customers_df, feature_columns, keep=("customer_id", LABEL)
    )
