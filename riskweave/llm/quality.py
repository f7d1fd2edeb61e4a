"""Quality filtering with thresholds that adapt to each language and source.

Typical values vary by group: German words are long, and forums contain more symbols than books.
Each signal is therefore summarised per language and source in a quantile sketch, and a document
fails if it lies far outside its group's interquartile range (IQR). These thresholds drop nothing
from a group without outliers.

The sketch is DDSketch (Masson et al., 2019), a histogram with geometrically growing bucket widths.
Sketches merge by adding counts, so Spark can build them with partial aggregation, skewed sources
add no cost, and the result is independent of partitioning.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, broadcast_if_small
from riskweave.functions.constants import constant
from riskweave.llm import hashing
from riskweave.llm.corpus import materialize, select_texts
from riskweave.llm.joins import lookup_join
from riskweave.llm.ragged import Ragged, rebatch_by_bytes, ragged_arange

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
RELATIVE_ACCURACY = 0.01

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
# Smaller values, including zero, are clamped into a single bucket.
_MIN_SKETCH_VALUE = 1e-6


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two count columns.

    ``min_spread`` is a lower bound on the IQR, which would otherwise be zero when most documents in
    a group share one value, such as having no symbols.
    """

    numerator: str
    denominator: str
    min_spread: float
    may_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)

    def is_beyond(self, thresholds: Column) -> Column:
        is_high = self.value > thresholds.high
        return (
            is_high | (self.value < thresholds.low) if self.may_be_too_low else is_high
        )


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, may_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "digits": QualitySignal("n_digits", "word_chars", 0.08),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
    "repetition": QualitySignal("n_repeat_words", "n_words", 0.09),
}


def compute_quality_counts(
    documents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``group_cols`` and ``COUNT_COLUMNS`` for each row.

    All counts are 0 for null text. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by an 8-gram
    that occurs more than once. Only ASCII capitals and digits are counted.
    """
    texts = select_texts(documents, *group_cols)
    output_template = texts.drop("text").withColumns(
        dict.fromkeys(COUNT_COLUMNS, F.lit(0).cast("long"))
    )

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            keys, counts = batch.drop_columns("text"), _counts(
                Ragged.of_bytes(batch["text"])
            )
            columns = [*keys.columns, *(counts[name] for name in COUNT_COLUMNS)]
            yield pa.record_batch(columns, names=[*keys.column_names, *COUNT_COLUMNS])

    return texts.mapInArrow(compute_partition_counts, output_template.schema)


def build_quantile_sketches(
    counts: DataFrame,
    group_cols: Sequence[str],
    signals: Mapping[str, QualitySignal] = SIGNALS,
) -> DataFrame:
    """Count documents (``n``) per group, ``signal`` and ``bucket``, skipping those with no words."""
    values = [
        F.struct(F.lit(name).alias("signal"), s.value.alias("value"))
        for name, s in signals.items()
    ]
    unpivoted = counts.where("n_words > 0").select(
        *group_cols, F.inline(F.array(*values))
    )
    bucket = F.ceil(
        F.ln(F.greatest("value", F.lit(_MIN_SKETCH_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return aggregate(
        unpivoted, [*group_cols, "signal", bucket.alias("bucket")], n="count(*)"
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or separate batches by ``group_cols``."""
    return aggregate(sketches, [*group_cols, "signal", "bucket"], n="sum(n)")


def estimate_quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``documents`` count and estimated ``q25`` and ``q75`` per group and signal."""
    # collect_list is safe: a sketch has at most a few thousand buckets, whatever the document count.
    histograms = aggregate(
        sketches,
        [*group_cols, "signal"],
        buckets="array_sort(collect_list(struct(bucket, n)))",
        documents="sum(n)",
    )

    def build_quantile_expr(q: float) -> str:
        bucket = f"""aggregate(buckets, struct(0L AS bucket, 0L AS n), (seen, next) ->
            if(seen.n >= {q}D * documents, seen,
                struct(next.bucket AS bucket, seen.n + next.n AS n))
        ).bucket"""
        return f"2 * power({_BUCKET_GROWTH_FACTOR}D, {bucket}) / {_BUCKET_GROWTH_FACTOR + 1}D"

    return histograms.selectExpr(
        "* EXCEPT (buckets)",
        f"{build_quantile_expr(0.25)} AS q25",
        f"{build_quantile_expr(0.75)} AS q75",
    )


def assess_quality(
    documents: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    signals: Mapping[str, QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` per row.

    ``base_failed`` flags texts that are too short or too repetitive regardless of group, including
    null and empty ones. ``outliers`` lists the signals more than ``iqr_multiplier`` times the IQR
    outside the quartiles; a value exactly on a threshold passes. Groups with fewer than
    ``min_group_size`` documents fall back to the thresholds of the next coarser level: the language,
    then the whole corpus. Null is a valid group key, and duplicate rows count separately. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    counts = materialize(compute_quality_counts(documents, group_cols))
    sketches = materialize(build_quantile_sketches(counts, group_cols, signals))
    assessed, threshold_cols = counts, []
    for level in range(len(group_cols), 0, -1):
        keys, name = group_cols[:level], f"_fences{level}"
        group_key = F.struct(*keys).alias("_peers")
        group_thresholds = _fences(sketches, keys, signals, iqr_multiplier).where(
            F.col("_size") >= min_group_size
        )
        group_thresholds = materialize(
            group_thresholds.select(group_key, "_size", F.col("_fences").alias(name))
        )
        assessed = lookup_join(
            assessed.select("*", group_key), group_thresholds, "_peers", "_size", "left"
        )
        assessed = assessed.drop("_peers", "_size")
        threshold_cols.append(name)

    global_thresholds = (
        _fences(sketches, [], signals, iqr_multiplier).select("_fences").scalar()
    )
    assessed = assessed.withColumn(
        "_fences", F.coalesce(*threshold_cols, global_thresholds)
    )
    thresholds = F.col("_fences")
    outliers = [
        F.when(signal.is_beyond(thresholds[name]), name)
        for name, signal in signals.items()
    ]
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    assessed = assessed.withColumns(
        {
            "base_failed": F.expr(base_failed),
            "outliers": F.array_compact(F.array(*outliers)),
        }
    )
    kept_expr = "NOT base_failed AND size(outliers) = 0 AS kept"
    return assessed.selectExpr(
        "doc_id", *COUNT_COLUMNS, "base_failed", kept_expr, "outliers"
    )


def filter_by_quality(documents: DataFrame, assessments: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` failed in ``assessments``, preserving all columns."""
    failed_ids = materialize(assessments.where("NOT kept").select("doc_id"))
    return documents.join(broadcast_if_small(failed_ids), "doc_id", "anti")


def _fences(
    sketches: DataFrame,
    group_cols: Sequence[str],
    signals: Mapping[str, QualitySignal],
    iqr_multiplier: float,
) -> DataFrame:
    """Compute each group's ``_size`` and outlier thresholds (Tukey's fences).

    The ``_fences`` column maps each signal to its ``low`` and ``high`` thresholds.
    """
    min_spreads = constant(
        {name: s.min_spread for name, s in signals.items()}, "map<string, double>"
    )
    margin = f"{iqr_multiplier}D * greatest(q75 - q25, {min_spreads}[signal])"
    thresholds = f"struct(q25 - {margin} AS low, q75 + {margin} AS high)"
    return aggregate(
        estimate_quartiles(merge(sketches, group_cols), group_cols),
        group_cols,
        _size="max(documents)",
        _fences=f"map_from_entries(collect_list(struct(signal, {thresholds})))",
    )


def _counts(texts: Ragged) -> dict[str, np.ndarray]:
    content = texts.values
    word_mask = hashing.is_word_byte(content)
    word_starts, word_ends = hashing.runs(texts, word_mask)
    words = Ragged(
        hashing.hash_spans(content, word_starts.values, word_ends), word_starts.bounds
    )

    line_starts, line_ends = hashing.runs(texts, content != ord("\n"))
    lines = Ragged(
        hashing.hash_spans(content, line_starts.values, line_ends), line_starts.bounds
    )
    words_before_start, words_before_end = np.searchsorted(
        word_starts.values, [line_starts.values, line_ends]
    )
    lines = lines.where(words_before_end > words_before_start)
    _, first_indices = np.unique(_scope_hashes_to_document(lines), return_index=True)
    n_distinct_lines = np.bincount(
        lines.row_numbers()[first_indices], minlength=len(texts)
    )

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    return {
        "n_words": words.lengths,
        "word_chars": word_starts.sums(word_ends - word_starts.values)
        - count_per_doc(content & 0xC0 == 0x80),
        "n_symbols": count_per_doc(
            np.logical_or.reduce([content == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": lines.lengths - n_distinct_lines,
        "n_repeat_words": words.sums(_in_repeated_window(words)),
        "n_lines": lines.lengths,
        "n_capitals": count_per_doc((content >= ord("A")) & (content <= ord("Z"))),
        "n_digits": count_per_doc((content >= ord("0")) & (content <= ord("9"))),
    }


def _in_repeated_window(words: Ragged) -> np.ndarray:
    shingles = hashing.hash_shingles(words, REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        _scope_hashes_to_document(shingles), return_inverse=True, return_counts=True
    )
    repeat_starts = ragged_arange(words.bounds[:-1], shingles.lengths).values[
        counts[inverse] > 1
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated


def _scope_hashes_to_document(hashes: Ragged) -> np.ndarray:
    """Salt hashes with their row number so they match only within the same document."""
    return hashes.values + hashes.row_numbers().view(np.uint64) * hashing.GOLDEN_GAMMA
