"""Profile CSV files whose schema is not known in advance."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, broadcast_if_small, materialize
from riskweave.functions.numbers import is_finite
from riskweave.operators.export_records import BLANK_LINE_PATTERN, with_fields
from riskweave.operators.profiling import summarise_value_counts

_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"


@dataclass(frozen=True)
class CsvProfile:
    """Statistics for each column in any header, plus record, header and skipped line counts."""

    columns: DataFrame
    records: int
    headers: int
    skipped_lines: int

    @classmethod
    def of(cls, lines: DataFrame) -> "CsvProfile":
        """Profile rows of ``file_name``, ``line_id`` and ``line_text`` in two scans.

        A file's first parseable line is its header. Lines that are blank, have malformed quotes,
        repeat the header or have extra fields are skipped. A column is null in records that are
        too short to contain it, and in files that lack it.
        """
        is_readable = (
            f"fields IS NOT NULL AND line_text NOT RLIKE r'{BLANK_LINE_PATTERN}'"
        )
        parsed_df = with_fields(lines).withColumn("is_readable", F.expr(is_readable))
        header_expr = "min_by(fields, if(is_readable, line_id, NULL))"
        headers = aggregate(parsed_df, ["file_name"], header=header_expr).where(
            "header IS NOT NULL"
        )
        column_names_udf = F.arrow_udf(_parse_column_names, "array<string>")
        headers = materialize(headers.withColumn("names", column_names_udf("header")))
        num_files = headers.count()

        counts_df = materialize(
            _counts(
                parsed_df.join(
                    broadcast_if_small(headers, num_files), "file_name", "left"
                )
            )
        )
        line_counts = (
            counts_df.where("column_name IS NULL").select("cells", "filled").first()
        )
        num_lines, num_records = line_counts or (0, 0)
        columns_df = headers.selectExpr(
            "explode(names) AS column_name", "0L AS weight"
        ).distinct()
        cell_counts_df = counts_df.where("column_name IS NOT NULL")
        combined_df = cell_counts_df.unionByName(columns_df, allowMissingColumns=True)
        return cls(
            _summarise_columns(combined_df, num_records),
            num_records,
            num_files,
            num_lines - num_records - num_files,
        )


def _parse_column_names(headers: pa.Array) -> pa.Array:
    """Return each header's column names, suffixing empty or duplicate ones with ``_<position>``."""

    def make_unique(fields: list[str]) -> list[str]:
        names: dict[str, None] = {}
        for position, name in enumerate(fields, 1):
            while not name or name in names:
                name += f"_{position}"
            names[name] = None
        return list(names)

    return pa.array(map(make_unique, headers.to_pylist()), pa.list_(pa.string()))


def _counts(lines: DataFrame) -> DataFrame:
    """Count cells by column and numeric value.

    Each line adds a sentinel cell with a null column name, non-empty if the line is a record.
    """
    is_record = "is_readable AND size(fields) <= size(header) AND fields != header"
    cells_expr = f"""if({is_record},
        arrays_zip(array_prepend(names, NULL), array_prepend(fields, 'record')),
        arrays_zip(array(string(NULL)), array('')))"""
    number = "try_cast(text AS double)"
    cells_df = lines.selectExpr(
        f"inline_outer({cells_expr}) AS (column_name, text)"
    ).withColumn(
        "value",
        F.expr(
            f"if(text RLIKE r'{_NUMBER_PATTERN}' AND {is_finite(number)}, {number}, NULL)"
        ),
    )
    return aggregate(
        cells_df,
        ["column_name", "value"],
        cells="count(*)",
        filled="count_if(text != '')",
        integers=f"count_if(text RLIKE r'{_INTEGER_PATTERN}' AND try_cast(text AS bigint) IS NOT NULL)",
        weight="count(value)",
    )


def _summarise_columns(counts_df: DataFrame, num_records: int) -> DataFrame:
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in ("filled", "integers")}
    data_type_expr = f"""CASE WHEN filled > value_count THEN 'string'
        WHEN integers = {num_records} THEN 'bigint' ELSE 'double' END"""
    return summarise_value_counts(counts_df, ["column_name"], **sum_exprs).selectExpr(
        "column_name",
        f"{data_type_expr} AS data_type",
        f"{num_records}L AS total_rows",
        f"{num_records}L - filled AS null_count",
        "value_count AS number_count",
        "* EXCEPT (column_name, value_count, filled, integers)",
    )
