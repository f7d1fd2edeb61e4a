"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one (method C, with exclusion).
Counts are frozen after training, so a text's code length depends only on that text. The predicted
language is the one with the shortest code length.

Byte strings are packed into integers: each byte is stored as its value plus one in nine bits, with
the last byte least significant. The empty context is 0, and right-shifting an n-gram by one symbol
gives its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.execution import aggregate, collect_bounded, materialize
from riskweave.llm.corpus import cache_per_worker, select_texts
from riskweave.llm.ragged import Ragged, block_spans, rebatch_by_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MAX_ORDER = 6
SPAN_BYTES = 2 << 20

_BITS_PER_SYMBOL = 9
_BYTE_VALUES = 256
_NGRAMS_PER_PARTIAL_COUNT = 1 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """Frozen PPM statistics for one language. ``ngrams`` must include every n-gram's suffixes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        order = np.argsort(ngrams)
        self._ngrams = ngrams[order]
        self._counts = counts[order]
        self._contexts, context_starts, self._distinct = np.unique(
            self._ngrams >> _BITS_PER_SYMBOL, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, context_starts)
        # After an escape, bytes seen in this context are excluded from the next shorter context.
        suffix_idx, _ = _search_sorted(
            self._ngrams, _ngram_suffix(self._ngrams, _ngram_length(self._ngrams) - 1)
        )
        self._ruled_out = np.add.reduceat(self._counts[suffix_idx], context_starts)

    def __len__(self) -> int:
        return len(self._ngrams)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(ngrams))
        excluded_count, excluded_bytes = np.zeros((2, len(ngrams)), np.int64)
        lengths = _ngram_length(ngrams)
        is_unmatched = np.ones(len(ngrams), bool)
        for length in range(lengths.max(initial=0), 0, -1):
            rows = np.flatnonzero(is_unmatched & (lengths >= length))
            node, has_context = _search_sorted(
                self._contexts, _ngram_suffix(ngrams[rows], length) >> _BITS_PER_SYMBOL
            )
            rows, node = rows[has_context], node[has_context]
            ngram_idx, is_seen = _search_sorted(
                self._ngrams, _ngram_suffix(ngrams[rows], length)
            )
            escapes = self._distinct[node]
            weight = np.where(is_seen, self._counts[ngram_idx], escapes)
            probability[rows] *= weight / (
                self._totals[node] - excluded_count[rows] + escapes
            )
            excluded_count[rows], excluded_bytes[rows] = self._ruled_out[node], escapes
            is_unmatched[rows[is_seen]] = False
        probability[is_unmatched] /= _BYTE_VALUES - excluded_bytes[is_unmatched]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language and contexts of up to ``order`` bytes."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, labelled: DataFrame, order: int = 3, max_ngrams: int = 2_000_000
    ) -> "LanguageModel":
        """Fit n-gram counts on the full ``text`` of each row with a ``lang``, including duplicates.

        The model is broadcast, so the ``max_ngrams`` budget is split evenly across languages. A
        language over budget keeps its unigrams and most frequent n-grams, and escapes to shorter
        contexts for the rest. Languages whose texts are all null or empty are omitted.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
        training = labelled.select("lang", "text").where("lang IS NOT NULL")
        lang_rows = collect_bounded(
            training.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        names = sorted(row.lang for row in lang_rows)
        partial_counts = training.mapInArrow(
            partial(_count_partition_ngrams, names=names, order=order),
            "language int, ngram long, n long",
        )
        counts = materialize(
            aggregate(partial_counts, ["language", "ngram"], n="sum(n)")
        )
        table = _prune_rare_ngrams(counts, max_ngrams // max(len(names), 1)).toArrow()
        lang_ids, ngrams, n = (
            table[name].to_numpy() for name in ("language", "ngram", "n")
        )
        trees = {
            names[lang_id]: ContextTree(
                ngrams[lang_ids == lang_id], n[lang_ids == lang_id]
            )
            for lang_id in np.unique(lang_ids)
        }
        return cls(trees, order)

    def code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams in _ngrams(texts, self.order):
            encoded = pa.array(ngrams.values).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_id, tree in enumerate(self.trees.values()):
                bits[:, lang_id] += ngrams.sums(
                    tree.code_lengths(distinct).take(indices), float
                )
        return bits

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Predict each text's language as a struct of ``lang_pred``, ``score``, ``bits_per_byte``.

        The score is the predicted language's posterior probability under a uniform prior; ties are
        broken by language name. A text that is null or has no letters gets ``und`` with score 0 and
        null ``bits_per_byte``, as does every text if the model has no languages.
        """
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
        if not self.trees:
            return undetermined
        get_model = cache_per_worker(spark, lambda: self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [get_model()._best(texts[span]) for span in block_spans(texts)]
            )

        return F.when(text.rlike(r"\p{L}"), predict_language(text)).otherwise(
            undetermined
        )

    def _best(self, column: pa.Array) -> pa.StructArray:
        texts = Ragged.of_bytes(column)
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        fields = {
            "lang_pred": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": min_bits / np.maximum(texts.lengths, 1),
        }
        return pa.record_batch(fields).to_struct_array()


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the prediction fields of ``LanguageModel.verdict`` for each row.

    Duplicate rows and null ids are kept, other columns are ignored, and empty input produces empty
    output.
    """
    prediction = model.verdict(documents.sparkSession, F.col("text")).alias("verdict")
    return (
        select_texts(documents)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8,
) -> DataFrame:
    """Keep rows written in a language the model was trained on, preserving all columns.

    By default, a text is dropped if its language is undetermined, if the best language is less
    likely than all others combined, or if even that language cannot compress it, as happens with
    languages absent from the training data.
    """
    prediction = model.verdict(documents.sparkSession, F.col("text"))
    return documents.where(
        (prediction.score >= min_score)
        & (prediction.bits_per_byte <= max_bits_per_byte)
    )


def _ngrams(texts: Ragged, order: int) -> Iterator[Ragged]:
    """Yield packed n-grams: each byte with up to ``order`` preceding bytes from the same text.

    Input is processed one span at a time to bound memory use regardless of text length.
    """
    for start in range(0, len(texts.values), SPAN_BYTES):
        overlap = min(order, start)
        span = texts.between(start - overlap, start + SPAN_BYTES)
        symbols = span.values.astype(np.int16) + 1
        ngrams = np.zeros(len(symbols), np.int64)
        for lag in range(min(order, len(symbols)), -1, -1):
            ngrams <<= _BITS_PER_SYMBOL
            ngrams[lag:] |= symbols[: len(symbols) - lag]
        for position in range(order):
            indices = span.bounds[:-1][span.lengths > position] + position
            ngrams[indices] = _ngram_suffix(ngrams[indices], position + 1)
        yield Ragged(ngrams, span.bounds).between(overlap, len(ngrams))


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str], order: int
) -> Iterator[pa.RecordBatch]:
    """Count the longest n-grams in a partition, then derive the counts of their suffixes."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["language", "ngram"], use_threads=False
        )
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def add_suffix_counts(counts: pa.Table) -> list[pa.RecordBatch]:
        ngrams = counts["ngram"].to_numpy()
        col_idx = counts.schema.get_field_index("ngram")
        suffix_counts = (
            counts.set_column(col_idx, "ngram", [_ngram_suffix(ngrams, n)]).filter(
                _ngram_length(ngrams) >= n
            )
            for n in range(1, order + 2)
        )
        return merge_counts(list(suffix_counts)).to_batches()

    buffer: list[pa.Table] = []
    for batch in rebatch_by_bytes(batches):
        lang_ids = pc.index_in(
            batch["lang"], pa.array(names, batch["lang"].type)
        ).to_numpy()
        for lang_id in np.unique(lang_ids):
            texts = Ragged.of_bytes(batch["text"].filter(lang_ids == lang_id))
            for span in _ngrams(texts, order):
                ngrams, n = np.unique(span.values, return_counts=True)
                span_counts = {
                    "language": np.full(len(n), lang_id),
                    "ngram": ngrams,
                    "n": n,
                }
                buffer.append(pa.table(span_counts))
        if sum(map(len, buffer)) > _NGRAMS_PER_PARTIAL_COUNT:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _NGRAMS_PER_PARTIAL_COUNT // 2:
                yield from add_suffix_counts(buffer.pop())
    if buffer:
        yield from add_suffix_counts(merge_counts(buffer))


def _prune_rare_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Drop n-grams below a per-language count threshold, always keeping unigrams.

    The threshold is the lowest power of two that at most ``limit`` n-grams reach. A suffix is at
    least as frequent as its n-gram, so every retained n-gram keeps its suffixes.
    """
    bucketed = counts.withColumn("magnitude", F.floor(F.log2("n")))
    histogram = aggregate(bucketed, ["language", "magnitude"], ngrams="count(*)")
    running_total = F.sum("ngrams").over(
        Window.partitionBy("language").orderBy(F.desc("magnitude"))
    )
    histogram = F.broadcast(histogram.withColumn("fits", running_total <= limit))
    retained = bucketed.join(histogram, ["language", "magnitude"]).where(
        f"fits OR ngram < {1 << _BITS_PER_SYMBOL}"
    )
    return retained.select("language", "ngram", "n")


def _ngram_length(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        1 << _BITS_PER_SYMBOL * np.arange(MAX_ORDER + 1), ngrams, "right"
    )


def _ngram_suffix(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return ngrams & (1 << _BITS_PER_SYMBOL * length) - 1


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
