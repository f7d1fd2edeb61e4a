"""Readers for transaction CSV files."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.times import ISO_TIMESTAMP_PATTERN, parse_utc_timestamp
from riskweave.schemas import EXPORT_HEADER, EXPORT_RECORD, STRING, TRANSACTION, struct

# Require a header in every file, escape quotes by doubling, keep whitespace and fail on bad records.
STRICT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_HEADER_TO_COLUMN = dict(zip(EXPORT_HEADER.split(","), EXPORT_RECORD.names))
# These columns are optional because no feature depends on them.
_OPTIONAL_COLUMNS = ("country_code", "currency_code")
# Read timestamps as strings: the CSV reader cannot apply an offset to a value without a time zone.
_COLUMN_TYPES = {field.name: field.dataType for field in TRANSACTION} | {
    "start_time": STRING
}


def is_csv(source: str) -> bool:
    """Return whether ``source`` is a file, directory or glob pattern with a CSV extension."""
    return source.rstrip("/").endswith((".csv", ".csv.gz"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with their source file path and a monotonically increasing ``line_id``."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "value AS line_text",
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read transactions from CSV files using the declared column types.

    The header may use export field names or table column names, in any order; extra columns are
    ignored. A type mismatch fails the job, so run files that may contain malformed records through
    ``ingest_transaction_export`` first to quarantine those records.
    """
    header = spark.read.options(**STRICT_CSV_OPTIONS).csv(path).columns
    columns = [_HEADER_TO_COLUMN.get(field, field) for field in header]
    if missing := [
        name
        for name in EXPORT_RECORD.names
        if name not in (*columns, *_OPTIONAL_COLUMNS)
    ]:
        raise ValueError(f"The header at {path} has no field for {', '.join(missing)}.")
    schema = struct(
        **{
            field: _COLUMN_TYPES.get(name, STRING)
            for field, name in zip(header, columns)
        }
    )
    raw_df = (
        spark.read.schema(schema).options(**STRICT_CSV_OPTIONS).csv(path).toDF(*columns)
    )
    fallback_expr = (
        "if(start_time IS NULL, NULL, raise_error(concat('Not a time: ', start_time)))"
    )
    parse_exprs = {
        "start_time": f"coalesce({parse_utc_timestamp('start_time', ISO_TIMESTAMP_PATTERN)}, {fallback_expr})"
    }
    output_columns = [name for name in TRANSACTION.names if name in columns]
    return raw_df.selectExpr(
        *(f"{parse_exprs.get(name, name)} AS {name}" for name in output_columns)
    )
