"""Helpers to write small input tables and to compare results."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskweave.operators.feature_set import FeatureSet
from riskweave.schemas import LABEL
from riskweave.sources.tables import Table


def write_table(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> str:
    """Append ``rows`` to ``table`` in ``data_dir`` as a Parquet file. Missing columns are null."""
    table_dir = data_dir / table.file_name
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
    pq.write_table(data, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def read_table(data_dir: str, table: Table) -> pa.Table:
    """Read all rows of ``table`` without using Spark."""
    return pq.read_table(Path(data_dir) / table.file_name)


def make_transaction(number: int, customer: str | None, **columns) -> dict:
    """Build a transaction row with defaults for the required columns."""
    defaults = {"transaction_id": f"T{number}", "load_date": date(2024, 4, 1)}
    return {**defaults, "customer_id": customer, **columns}


def make_feature_set(
    spark: SparkSession, columns: Mapping, labels: Iterable | int = 0
) -> FeatureSet:
    """Build a labelled feature set for customers ``C0``, ``C1``, ..., one feature per column."""
    pdf = pd.DataFrame(columns, dtype=float)
    pdf = pdf.assign(
        customer_id=[f"C{number}" for number in pdf.index], **{LABEL: labels}
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    return FeatureSet.from_columns(df, list(columns), keep=["customer_id", LABEL])


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(map(_is_close, got.values(), wanted.values())), f"{got} != {wanted}"


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC-AUC over all positive-negative pairs, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def best_single_feature_auc(labels: np.ndarray, features: pd.DataFrame) -> float:
    """Return the highest ROC-AUC of any single feature or its negation."""
    return max(
        0.5 + abs(pairwise_auc(labels, values) - 0.5) for _, values in features.items()
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
