"""Validate the lines of the CSV export and parse them into typed records.

Spark's CSV reader silently repairs malformed quotes and pads short records. Financial records must
be rejected with a reason instead, so the format is validated here with column expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField

from riskweave.functions.times import ISO_SECONDS_PATTERN, parse_utc_timestamp
from riskweave.schemas import DOUBLE, EXPORT_RECORD, INT, TIME

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
BLANK_LINE_PATTERN = r"\A[ \t\r]*+\z"
_HEADER_OR_BLANK_PATTERN = rf"\A(?:TransactionId,|{BLANK_LINE_PATTERN})"
_NUMBER_PATTERNS = {DOUBLE: r"\A-?[0-9]++(?:\.[0-9]++)?\z", INT: r"\A-?[0-9]++\z"}

_STRIP_TRAILING_CR_SQL = (
    r"if(endswith(line_text, '\r'), left(line_text, len(line_text) - 1), line_text)"
)
# Splits a record into unquoted fields; evaluates to null if the quoting is malformed.
_SPLIT_FIELDS_SQL = f"""
CASE WHEN NOT contains(record, '"') THEN split(record, ',')
WHEN record RLIKE r'{_RECORD_PATTERN}' THEN transform(
    regexp_extract_all(concat(record, ','), r'({_FIELD_PATTERN}),'),
    f -> if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)
) END
"""


def with_fields(lines: DataFrame) -> DataFrame:
    """Add each line's unquoted ``fields``, or null if the quoting is malformed."""
    records_df = lines.selectExpr("*", f"{_STRIP_TRAILING_CR_SQL} AS record")
    return records_df.selectExpr("*", f"{_SPLIT_FIELDS_SQL} AS fields")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``outcome``, parsing accepted lines and keeping the raw text of the rest.

    The status is the first match among ``skipped`` (header or blank), ``bad_shape``, ``no_id``,
    ``bad_time``, ``bad_number`` and ``ok``. The outcome is ``accepted``, ``skipped`` or
    ``quarantined``; writing the result partitioned by outcome produces all outputs in one pass.
    """
    names = EXPORT_RECORD.names
    text_exprs = (
        f"nullif(get(fields, {i}), '') AS {name}_text" for i, name in enumerate(names)
    )
    status_expr = f"""
        CASE WHEN line_text RLIKE r'{_HEADER_OR_BLANK_PATTERN}' THEN 'skipped'
        WHEN fields IS NULL OR size(fields) != {len(names)} THEN 'bad_shape'
        WHEN transaction_id IS NULL THEN 'no_id'
        WHEN {_any_cast_failed(TIME)} THEN 'bad_time'
        WHEN {_any_cast_failed(DOUBLE, INT)} THEN 'bad_number'
        ELSE 'ok' END
    """
    return (
        with_fields(lines)
        .selectExpr("*", *text_exprs)
        .selectExpr(
            "*", *(f"{_cast_field(field)} AS {field.name}" for field in EXPORT_RECORD)
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "line_id",
            "file_name",
            "if(status = 'ok', NULL, line_text) AS line_text",
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in names),
            "decode(status, 'ok', 'accepted', 'skipped', 'skipped', 'quarantined') AS outcome",
        )
    )


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation as typed transactions."""
    return validated_df.where("outcome = 'accepted'").select(*EXPORT_RECORD.names)


def select_quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their file, raw text and rejection reason."""
    quarantined_df = validated_df.where("outcome = 'quarantined'")
    return quarantined_df.select("line_id", "file_name", "line_text", "status")


def _cast_field(field: StructField) -> str:
    """Build SQL that casts the field's text to its type, or gives null if the format is invalid."""
    text_column = f"{field.name}_text"
    if field.dataType == TIME:
        return parse_utc_timestamp(text_column, ISO_SECONDS_PATTERN)
    if field.dataType in _NUMBER_PATTERNS:
        cast_expr = f"try_cast({text_column} AS {field.dataType.simpleString()})"
        return f"if({text_column} RLIKE r'{_NUMBER_PATTERNS[field.dataType]}', {cast_expr}, NULL)"
    return text_column


def _any_cast_failed(*data_types: DataType) -> str:
    names = [field.name for field in EXPORT_RECORD if field.dataType in data_types]
    return " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in names
    )
