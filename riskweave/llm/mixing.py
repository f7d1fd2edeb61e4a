"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 1.6 contributes every document once, plus a sample covering the
remaining 0.6 of its words. Each document has an inclusion probability ``p`` and a uniform random
number ``u``, and is ranked by ``(u / (1 - u)) / (p / (1 - p))``. The sample takes the first
documents in that order, and its size is fixed in advance as the sum of the probabilities.

The implementation uses only DataFrame expressions. Sources are never collected to the driver and
ranks are computed in ordered slices, so it handles any number of sources and any amount of skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate
from riskweave.functions.numbers import is_finite
from riskweave.llm.corpus import WORD_PATTERN, materialize
from riskweave.llm.joins import lookup_join, replicate_rows
from riskweave.operators.running_totals import with_rank, with_running_totals

Weights = Mapping[str | None, float] | Sequence[float]


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count to rows of ``source`` and ``source_size``.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    ``weights`` is either a mapping by source, where omitted sources get weight 0, or a sequence
    assigned round-robin to the sources sorted by name, nulls last.
    """
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weighted = source_sizes.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(0.0))
        )
    else:
        weight = F.get(
            F.lit(list(map(float, weights))),
            F.expr(f"int((rank - 1) % {len(weights)})"),
        )
        weighted = with_rank(source_sizes, [], [F.asc_nulls_last("source")]).withColumn(
            "weight", weight
        )
    weighted = materialize(
        weighted.withColumn("room", F.col("source_size") * max_copies)
    )
    total_words = weighted.agg(F.sum("source_size")).first()[0] or 0
    solution = _solve_water_filling(
        weighted.withColumn("amount", F.lit(total_share * total_words)), []
    ).first()
    target = F.least("room", F.col("weight") * (solution.level or 0.0))
    return weighted.select(*source_sizes.columns, target.alias("target"))


def plan_mix(
    documents: DataFrame,
    weights: Weights = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
    priority: Column | None = None,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include. See ``compute_source_targets``.

    Inclusion probabilities are proportional to ``priority``, capped at 1. The default priority is
    document size, so the longest documents are always included and the total has low variance. If
    the sampled word count still misses the target by more than the relative ``tolerance``, as
    happens with small sources, the rank cutoff is adjusted to within half a document of that margin.

    Null text has size 0, and a null source is treated as its own source. Rows with no words or no
    positive priority get only the whole copies and are never sampled. Duplicate rows count
    separately, and ties go to the smaller ``doc_id``. Random draws are hashes of id, text and
    ``seed``, so the plan is deterministic. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.

    Columns: ``doc_id``, ``source``, ``text_hash``, ``size``, ``source_size``, ``target`` and
    ``copies``.
    """
    inputs = materialize(_select_sampling_inputs(documents, priority))
    source_sizes = aggregate(
        inputs, ["source"], source_size="sum(size)", rows="count(*)"
    )
    targets = compute_source_targets(
        source_sizes, weights, total_share, max_copies
    ).selectExpr(
        "*",
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS whole_copies",
        "target - whole_copies * source_size AS amount",
    )
    by_priority = _join_on_source(
        aggregate(inputs, ["source", "priority"], room="sum(size)"), targets
    )
    levels = _solve_water_filling(
        by_priority.withColumn("weight", F.expr("room * priority")), ["source"]
    )
    source_params = targets.join(
        levels.toDF("name", "level"), F.expr("source <=> name"), "left"
    )

    random_bits = f"shiftrightunsigned(xxhash64({seed:d}, doc_id, text_hash), 12)"
    scored = _join_on_source(inputs, source_params).selectExpr(
        "* EXCEPT (name, rows, level, priority)",
        # Cast to single precision to mask rounding differences caused by summation order.
        "least(coalesce(float(level), 0) * priority, 1) AS chance",
        f"({random_bits} + 0.5D) / power(2, 52) AS uniform",
        "try_divide(uniform * (1 - chance), (1 - uniform) * chance) AS odds_ratio",
        "1 AS one",
    )
    order_by = [F.asc_nulls_last("odds_ratio"), "doc_id", "text_hash"]
    ranked = with_running_totals(
        scored.drop("uniform"), ["source"], order_by, ["one", "size", "chance"]
    )
    overshoot = "size_running - size / 2 - amount"
    margin = f"{tolerance}D * target"
    is_sampled = f"""chance > 0 AND {overshoot} <= {margin}
        AND (one_running <= round(float(chance_total)) OR {overshoot} <= -{margin})"""
    copies_expr = f"whole_copies + int({is_sampled}) AS copies"
    return ranked.selectExpr(
        "doc_id", "source", "text_hash", "size", "source_size", "target", copies_expr
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as many times as ``plan`` specifies, preserving all columns."""
    copy_counts = aggregate(
        plan, [_document_key(F.col("text_hash"))], rows="count(*)", copies="sum(copies)"
    )
    return replicate_rows(documents, _document_key(F.xxhash64("text")), copy_counts)


def _select_sampling_inputs(documents: DataFrame, priority: Column | None) -> DataFrame:
    """Select only the columns needed for planning, replacing invalid priorities with 0."""
    inputs = documents.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        (F.lit(None) if priority is None else priority).alias("priority"),
    )
    priority_expr = f"double({'size' if priority is None else 'priority'})"
    is_valid = f"size > 0 AND {priority_expr} > 0 AND {is_finite(priority_expr)}"
    return inputs.withColumn("priority", F.expr(f"if({is_valid}, {priority_expr}, 0D)"))


def _document_key(text_hash: Column) -> Column:
    return F.struct("doc_id", "source", text_hash.alias("text_hash")).alias("key")


def _solve_water_filling(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Find the ``level`` per group at which ``least(room, level * weight)`` sums to ``amount``.

    Rows saturate in ascending order of ``room / weight``. Treating any prefix as saturated gives a
    lower bound on the level, and the correct prefix gives the exact value, so take the maximum.
    """
    eligible = df.where("weight > 0")
    order_by = [F.desc(F.expr("room / weight")), "weight"]
    cumulative = with_running_totals(eligible, group_cols, order_by, ["room", "weight"])
    return aggregate(
        cumulative,
        group_cols,
        level="max((amount - (room_total - room_running)) / weight_running)",
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join on ``source``, wrapping the join key in a struct to make the join null-safe."""
    lookup = materialize(
        per_source.withColumn("key", F.struct("source")).drop("source")
    )
    return lookup_join(
        df.withColumn("key", F.struct("source")), lookup, "key", "rows"
    ).drop("key")
