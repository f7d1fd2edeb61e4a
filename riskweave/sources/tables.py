"""Batch and streaming readers for the input tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave import schemas
from riskweave.execution import materialize, repartition_if_small
from riskweave.operators import export_records
from riskweave.operators.feature_set import FeatureSet
from riskweave.schemas import DOUBLE, INT, LONG, STRING, TIME, struct
from riskweave.sources import csv_files, files
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.releases import current_folder

_MICRO_BATCH_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet``."""

    name: str
    schema: StructType

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def path(self, source: str) -> str:
        """Resolve the table path from ``source``, either the path itself or its parent directory."""
        source = source.rstrip("/")
        return source if source.endswith(".parquet") else f"{source}/{self.file_name}"

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(source))
            .select(*self.schema.names)
        )

    def stream(
        self, spark: SparkSession, source: str, in_one_batch: bool = False
    ) -> DataFrame:
        """Stream new files, sizing micro-batches to the cluster unless ``in_one_batch`` is set."""
        parent, separator, name = self.path(source).rpartition("/")
        max_batch_bytes = (
            spark.sparkContext.defaultParallelism * _MICRO_BATCH_BYTES_PER_CORE
        )
        reader = spark.readStream.schema(self.schema)
        if not in_one_batch:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # Use a glob, which can also match a single file; a literal path must be a directory.
        return reader.parquet(f"{parent}{separator}{{{name}}}")


TRANSACTIONS = Table("raw_transactions", schemas.TRANSACTION)
EXPORT_LINES = Table(
    "export_lines", struct(line_id=LONG, file_name=STRING, line_text=STRING)
)
REQUESTS = Table(
    "score_requests", struct(request_id=LONG, received_at=TIME, body=STRING)
)
REQUEST_OUTCOMES = Table(
    "request_outcomes", struct(request_id=LONG, reported_at=TIME, outcome=INT)
)
LABELLED_CUSTOMERS = Table(
    "labelled_customers",
    struct(customer_id=STRING, **schemas.LABELLED_TYPES, is_high_risk=INT),
)
HOLDOUT_SCORES = Table(
    "holdout_scores",
    struct(
        customer_id=STRING,
        model_name=STRING,
        is_high_risk=INT,
        prediction=INT,
        probability=DOUBLE,
    ),
)
SAVED_FOREST = Table(
    "saved_forest",
    struct(
        tree_id=LONG,
        node_path=STRING,
        feature=STRING,
        threshold=DOUBLE,
        risk_share=DOUBLE,
    ),
)
SAVED_BINS = Table(
    "saved_woe_bins", struct(feature=STRING, upper_edge=DOUBLE, woe=DOUBLE)
)
SAVED_WEIGHTS = Table("saved_weights", struct(feature=STRING, weight=DOUBLE))
SAVED_CENTRES = Table(
    "saved_centres",
    struct(
        cluster_id=LONG,
        recency=DOUBLE,
        frequency=DOUBLE,
        monetary=DOUBLE,
        recency_scale=DOUBLE,
        frequency_scale=DOUBLE,
        monetary_scale=DOUBLE,
    ),
)


def read_export_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read export lines from their Parquet table or from text files at a ``.csv`` path or glob."""
    if csv_files.is_csv(source):
        return csv_files.read_lines(spark, source)
    return repartition_if_small(EXPORT_LINES.read(spark, source))


def export_fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the export files' paths, sizes and modification times without reading their contents."""
    path = source if csv_files.is_csv(source) else EXPORT_LINES.path(source)
    return str(
        files.list_data_files(spark, path)
        .selectExpr("bit_xor(xxhash64(version))")
        .first()[0]
    )


def read_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Read transactions from a Parquet table, CSV files with a header or an ingest job's output."""
    if csv_files.is_csv(source):
        return csv_files.read_transactions(spark, source)
    folder = current_folder(spark, source)
    if files.exists(spark, f"{folder}/lines"):
        lines_schema = StructType([*schemas.EXPORT_RECORD, *struct(outcome=STRING)])
        return export_records.select_accepted(
            spark.read.schema(lines_schema).parquet(f"{folder}/lines")
        )
    if folder != source:
        return (
            KeyedTables(spark, source)
            .read("transactions")
            .select(*TRANSACTIONS.schema.names)
        )
    return TRANSACTIONS.read(spark, source)


def read_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read the logged scoring requests, including duplicates."""
    return repartition_if_small(REQUESTS.read(spark, source))


def read_labelled(
    spark: SparkSession,
    source: str,
    features: tuple[str, ...] = schemas.LABELLED_FEATURES,
) -> FeatureSet:
    """Read the ID, label and ``features`` of every labelled customer."""
    source_df = LABELLED_CUSTOMERS.read(spark, source)
    customers_df = repartition_if_small(source_df)
    if customers_df is not source_df:
        # Fitting makes several passes, so materialize to avoid repeating the shuffle.
        customers_df = materialize(customers_df)
    return FeatureSet.from_columns(
        customers_df, features, keep=("customer_id", schemas.LABEL)
    )
