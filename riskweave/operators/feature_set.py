"""Rows with a vector of named numeric features, used to pass features between operators.

Feature names come from the data. They may differ only in case or contain commas and quotes, so
they are not safe to use as column names.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.execution import materialize, create_single_partition_df
from riskweave.functions.constants import by_slot
from riskweave.schemas import built_name

_MAX_COLUMN_NAME = 80


@dataclass(frozen=True)
class FeatureSet:
    """A DataFrame with a ``features`` array column, and the name of each array index (*slot*)."""

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def from_columns(
        cls, df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
    ) -> "FeatureSet":
        """Assemble numeric ``columns`` into a feature array, retaining the ``keep`` columns."""
        features_expr = feature_array_sql([f"`{column}`" for column in columns])
        return cls(df.selectExpr(*keep, f"{features_expr} AS features"), tuple(columns))

    @property
    def other_columns(self) -> list[str]:
        return [column for column in self.rows.columns if column != "features"]

    def with_rows(self, df: DataFrame) -> "FeatureSet":
        return FeatureSet(df, self.names)

    def with_column(self, name: str, column: Column) -> "FeatureSet":
        return self.with_rows(self.rows.withColumn(name, column))

    def with_values(self, expression: str) -> "FeatureSet":
        """Replace the feature array with the result of a SQL ``expression``, keeping the names."""
        return self.with_column("features", F.expr(expression))

    def where(self, condition: Column | str) -> "FeatureSet":
        return self.with_rows(self.rows.where(condition))

    def keeping(self, *columns: str) -> "FeatureSet":
        """Select only ``columns`` and the feature array."""
        return self.with_rows(self.rows.select(*columns, "features"))

    def materialized(self) -> "FeatureSet":
        return self.with_rows(materialize(self.rows))

    def slots_of(self, names: Sequence[str]) -> list[int | None]:
        """Return each name's slot or None, accepting either spelling of a category count."""
        slot_by_name = {built_name(name): slot for slot, name in enumerate(self.names)}
        return [slot_by_name.get(built_name(name)) for name in names]

    def select(self, names: Sequence[str]) -> "FeatureSet":
        """Select the features in ``names``, in that order. Missing features are null."""
        if tuple(names) == self.names:
            return self
        exprs = [
            "NULL" if slot is None else f"features[{slot}]"
            for slot in self.slots_of(names)
        ]
        return FeatureSet(self.with_values(feature_array_sql(exprs)).rows, tuple(names))

    def mapped(self, build_expr: Callable[[str, str], str]) -> "FeatureSet":
        """Transform each feature with the SQL returned by ``build_expr(name, value_expr)``."""
        exprs = [
            build_expr(name, f"features[{slot}]")
            for slot, name in enumerate(self.names)
        ]
        return self.with_values(computed_array_sql(exprs))

    def by_slot(self) -> DataFrame:
        """Explode to one row per input row and feature, with its ``slot`` and ``value``."""
        # Plain posexplode would evaluate the array two more times to pre-filter empty arrays.
        explode_fn = "posexplode_outer" if self.names else "posexplode"
        return self.rows.selectExpr(
            *self.other_columns, f"{explode_fn}(features) AS (slot, value)"
        )

    def long(self, value_name: str) -> DataFrame:
        """Convert to long format: ``slot``, ``feature`` and value per input row and feature."""
        name_expr = by_slot(self.names, "string")
        return self.by_slot().selectExpr(
            *self.other_columns,
            "slot",
            f"{name_expr} AS feature",
            f"value AS {value_name}",
        )

    def wide(self) -> DataFrame:
        """Convert to wide format: one column per feature, named as in ``dictionary``."""
        columns = enumerate(column_names(self.names))
        exprs = [f"features[{slot}] AS `{column}`" for slot, column in columns]
        return self.rows.selectExpr(*self.other_columns, *exprs)

    def dictionary(self) -> DataFrame:
        """Return the mapping from feature names to the column names used by ``wide``."""
        entries = zip(
            range(1, len(self.names) + 1), self.names, column_names(self.names)
        )
        schema = "feature_no int, feature string, column_name string"
        return create_single_partition_df(self.rows.sparkSession, entries, schema)


def feature_array_sql(exprs: Iterable[str]) -> str:
    """Build SQL for a ``features`` array from numeric expressions."""
    return f"CAST(array({', '.join(f'double({expr})' for expr in exprs)}) AS array<double>)"


def computed_array_sql(exprs: Iterable[str]) -> str:
    """Like ``feature_array_sql``, but for expressions that generate a large amount of code.

    Whole-stage code generation would put them all in one method, too large for the JVM to compile.
    A higher-order function makes Spark generate this step separately, split into small methods.
    """
    return (
        f"if(exists(array(true), always -> always), {feature_array_sql(exprs)}, NULL)"
    )


def column_names(names: Sequence[str]) -> list[str]:
    """Return a unique, sanitised column name for each feature.

    A name that needs sanitising, or that differs from another only in case, gets a hash suffix.
    """
    lowercase_counts = Counter(name.lower() for name in names)

    def to_column_name(name: str) -> str:
        sanitised = re.sub(r"[^A-Za-z0-9_]", "_", name)[:_MAX_COLUMN_NAME]
        if sanitised == name and (
            name == name.lower() or lowercase_counts[name.lower()] == 1
        ):
            return name
        return f"{sanitised}__{hashlib.sha256(name.encode()).hexdigest()[:12]}"

    return [to_column_name(name) for name in names]


def to_numpy_matrix(features: pa.Array, num_features: int) -> np.ndarray:
    """Convert a batch of feature arrays to a matrix with one row per array; nulls become NaN."""
    return (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), num_features)
    )


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
