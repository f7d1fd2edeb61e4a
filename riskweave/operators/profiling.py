"""Profile the columns of a table: missing values, summary statistics and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskweave.execution import aggregate, create_single_partition_df
from riskweave.functions.constants import by_slot, constant, string_literal
from riskweave.functions.numbers import ratio, sum_or_zero
from riskweave.functions.records import records
from riskweave.operators.binning import Distribution
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.running_totals import with_running_totals
from riskweave.operators.sketches import sketched_quantiles

_QUARTILES = {"q25": 1, "median": 2, "q75": 3}


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_by_null_pattern(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute statistics for each pattern of nulls across ``numeric_cols`` in a single scan.

    Returns the row count (``rows``), the null count of every column (``nulls``), and the moments
    of each numeric column pair (``pairs``).
    """

    def moment_exprs(a: str, b: str) -> dict[str, str]:
        exprs = {"n": "count(*)", "covariance": f"covar_pop(`{a}`, `{b}`)"}
        for axis, value in (("x", f"double(`{a}`)"), ("y", f"double(`{b}`)")):
            exprs |= {
                f"{axis}_{func}": f"{func}({value})" for func in ("avg", "min", "max")
            }
            exprs[f"{axis}_variance"] = f"covar_pop({value}, {value})"
        return exprs

    patterns_df = aggregate(
        df,
        [F.isnull(df[column]) for column in numeric_cols],
        rows="count(*)",
        nulls=f"array({', '.join(f'count(*) - count(`{name}`)' for name in df.columns)})",
        pairs=records(moment_exprs(a, b) for a, b in _column_pairs(numeric_cols)),
    )
    return patterns_df.select("rows", "nulls", "pairs")


def column_overview(
    df: DataFrame, stats_cols: Sequence[str] = (), patterns_df: DataFrame | None = None
) -> DataFrame:
    """Return each column's position, type and null count, plus statistics for ``stats_cols``.

    If ``patterns_df`` is given (the materialized output of ``aggregate_by_null_pattern`` for
    ``stats_cols``), ``df`` is not scanned.
    """
    column_moments = {
        a: f"pairs[{i}]" for i, (a, b) in enumerate(_column_pairs(stats_cols)) if a == b
    }
    null_stats = dict.fromkeys(
        ("mean", "std", "min_value", "max_value"), "double(NULL)"
    )

    def describe_column(position: int, name: str, data_type: str) -> dict[str, str]:
        row_count = sum_or_zero("rows")
        null_count = sum_or_zero(f"nulls[{position - 1}]")
        return {
            "column_name": string_literal(name),
            "column_no": str(position),
            "data_type": string_literal(data_type),
            "total_rows": row_count,
            "null_count": null_count,
            "null_percent": ratio(f"100 * {null_count}", row_count),
            **(
                _pooled_stats_exprs(column_moments[name])
                if name in column_moments
                else null_stats
            ),
        }

    profiles = records(
        describe_column(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    )
    patterns_df = (
        aggregate_by_null_pattern(df, stats_cols)
        if patterns_df is None
        else patterns_df
    )
    return patterns_df.selectExpr(f"{profiles} AS columns").selectExpr(
        "inline(columns)"
    )


def missing_values(overview_df: DataFrame) -> DataFrame:
    """Return the profiled columns that contain nulls, ranked by descending null count."""
    # An unpartitioned window is safe here: there is only one row per column.
    rank = "row_number() OVER (ORDER BY null_count DESC, column_name)"
    return overview_df.where("null_count > 0").selectExpr(
        "column_name", "null_count", "null_percent", f"{rank} AS missing_rank"
    )


def with_quartiles(
    overview_df: DataFrame, quartiles: Mapping[str, list[float] | None]
) -> DataFrame:
    """Add ``q25``, ``median`` and ``q75`` to an overview, between its min and max columns."""
    cut_points = f"{constant(quartiles, 'map<string, array<double>>')}[column_name]"
    quartile_exprs = (
        f"{cut_points}[{index}] AS {name}" for name, index in _QUARTILES.items()
    )
    return overview_df.selectExpr("* EXCEPT (max_value)", *quartile_exprs, "max_value")


def summarise_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of ``columns`` per group."""
    keys = [group_col, "column_name"]
    long_df = df.unpivot(group_col, list(columns), "column_name", "value")
    return summarise_value_counts(
        aggregate(long_df, [*keys, "value"], weight="count(value)"), keys
    )


def summarise_value_counts(
    counts_df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute summary statistics per group from each distinct ``value`` and its ``weight``.

    ``extra_aggs`` are additional SQL aggregates. Values are ranked with running totals, so groups
    can be of any size.
    """
    weighted_df = counts_df.selectExpr("*", "weight * value AS mass")
    ranked_df = with_running_totals(weighted_df, keys, ["value"], ["weight", "mass"])

    def quartile_expr(index: int) -> str:
        position = f"(weight_total - 1) * {index}"
        lower, upper = (
            f"max(value) FILTER (WHERE weight_running - weight <= ({position} + {offset}) div 4)"
            for offset in (0, 3)
        )
        return f"{lower} + ({upper} - {lower}) * max({position} % 4 / 4)"

    sum_of_squares = (
        "sum(weight * pow(value - try_divide(mass_total, weight_total), 2))"
    )
    variance = f"if(min(value) = max(value), 0, {sum_of_squares}) / (sum(weight) - 1)"
    return aggregate(
        ranked_df,
        keys,
        value_count="sum(weight)",
        mean="try_divide(sum(mass), sum(weight))",
        std=f"if(sum(weight) > 1, sqrt({variance}), NULL)",
        min_value="min(value)",
        **{name: quartile_expr(index) for name, index in _QUARTILES.items()},
        max_value="max(value)",
        **extra_aggs,
    )


def pairwise_correlations(
    df: DataFrame, patterns_df: DataFrame | None = None
) -> DataFrame:
    """Compute the Pearson correlation of each numeric column pair where both are non-null.

    Each pair pools its moments from the matching groups of ``aggregate_by_null_pattern``. If these
    are given as ``patterns_df``, ``df`` is not scanned.
    """
    columns = numeric_columns(df)
    pairs = _column_pairs(columns)
    patterns_df = (
        aggregate_by_null_pattern(df, columns) if patterns_df is None else patterns_df
    )
    moments_df = patterns_df.selectExpr("posexplode(pairs) AS (pair, part)").select(
        "pair", "part.*"
    )
    window = "OVER (PARTITION BY pair)"
    mean_deltas = (
        f"{v}_avg - sum(n * {v}_avg) {window} / sum(n) {window} AS {v}_gap"
        for v in "xy"
    )
    norms = " * ".join(
        f"sqrt(sum(n * ({v}_variance + {v}_gap * {v}_gap)))" for v in "xy"
    )
    pearson = f"try_divide(sum(n * (covariance + x_gap * y_gap)), {norms})"
    correlations_df = aggregate(
        moments_df.dropna().selectExpr("*", *mean_deltas),
        ["pair"],
        n="sum(n)",
        both_vary="min(x_min) < max(x_max) AND min(y_min) < max(y_max)",
        pearson=f"greatest(-1D, least(1D, {pearson}))",
    )
    matrix_df = create_single_partition_df(
        df.sparkSession,
        (
            (pair_id, *names)
            for pair_id, (a, b) in enumerate(pairs)
            for names in {(a, b), (b, a)}
        ),
        "pair int, column_a string, column_b string",
    )
    # Safe to broadcast: there is at most one row per column pair.
    return matrix_df.join(F.broadcast(correlations_df), "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS pair_rows",
        "if(both_vary, if(column_a = column_b, 1D, pearson), NULL) AS correlation",
    )


def estimate_quantiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate the quantiles of all numeric columns in one pass, with a bounded rank error."""
    distribution = Distribution.of(FeatureSet.from_columns(df, numeric_columns(df)))
    quantiles_df = sketched_quantiles(
        distribution.rows, "slot", [pct / 100 for pct in percentiles]
    )
    return quantiles_df.selectExpr(
        "*", "posexplode(estimates) AS (at, estimate)"
    ).selectExpr(
        f"{by_slot(distribution.names, 'string')} AS column_name",
        f"{by_slot(percentiles, 'int', 'at')} AS pct",
        "size AS value_count",
        "estimate",
    )


def _column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(columns, 2))


def _pooled_stats_exprs(moments: str) -> dict[str, str]:
    """Build SQL that pools a column's non-null group ``moments`` into mean, stddev, min and max."""
    non_null_filter = f"FILTER (WHERE {moments}.x_avg IS NOT NULL)"
    n = f"sum({moments}.n) {non_null_filter}"
    low = f"min({moments}.x_min)"
    high = f"max({moments}.x_max)"
    mean = f"sum({moments}.n * {moments}.x_avg) / {n}"
    sum_of_squares = f"""aggregate(collect_list({moments}) {non_null_filter}, 0D,
        (total, p) -> total + p.n * (p.x_variance + pow(p.x_avg - {mean}, 2)))"""
    std = (
        f"if({n} > 1, if({low} = {high}, 0D, sqrt({sum_of_squares} / ({n} - 1))), NULL)"
    )
    return {"mean": mean, "std": std, "min_value": low, "max_value": high}
