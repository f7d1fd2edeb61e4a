"""Test language identification against a reference PPM coder and check held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm import queries
from riskweave.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_known_languages,
)
from riskweave.llm.ragged import Ragged
from tests.llm.corpora import documents, make_dataframe

_TRAINING_TEXTS = {
    "aa": ["abracadabra", "a cab", "ra"],
    "bb": ["über die brücke", "bad", "bad"],
}


def _reference_ppm_bits(samples: list[str], text: str, order: int) -> float:
    """Return the code length of ``text`` in bits, using standard PPM method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for sample in map(str.encode, samples):
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                counts_by_context[sample[pos - length : pos]][byte] += 1
    encoded, bits = text.encode(), 0.0
    for pos, byte in enumerate(encoded):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = counts_by_context[encoded[pos - length : pos]]
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if counts:
                bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def _fit_model(spark, **options) -> LanguageModel:
    rows = [
        row
        for lang, texts in _TRAINING_TEXTS.items()
        for row in documents(texts, lang=lang)
    ]
    invalid_rows = documents(["unlabelled"]) + documents([None, ""], lang="cc")
    return LanguageModel.fit(make_dataframe(spark, rows + invalid_rows), **options)


@pytest.fixture(scope="module")
def model(spark):
    return _fit_model(spark)


@pytest.mark.parametrize("span_bytes", [2, 7, 1000])
def test_code_lengths_match_reference_coder(model, monkeypatch, span_bytes):
    monkeypatch.setattr("riskweave.llm.language_id.SPAN_BYTES", span_bytes)
    texts = ["abracadabra", "", "a", "brücken", "dab rab cab", "xyz😀", "\0"]
    expected = [
        [_reference_ppm_bits(samples, text, 3) for samples in _TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert list(model.trees) == ["aa", "bb"]
    assert model.code_lengths(Ragged.of_bytes(pa.array(texts))) == pytest.approx(
        np.array(expected)
    )


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    pruned_model = _fit_model(spark, order=6, max_ngrams=30)
    assert all(len(tree) <= 15 for tree in pruned_model.trees.values())
    for context in (b"", b"abr", b"zzba"):
        texts = [context, *(context + bytes([byte]) for byte in range(256))]
        context_bits, *extended_bits = pruned_model.code_lengths(
            Ragged.of_bytes(pa.array(texts))
        )
        assert np.exp2(context_bits - extended_bits).sum(axis=0) == pytest.approx(1)


def test_identifies_languages_of_held_out_documents(spark, corpus, corpus_rows):
    predictions = {
        row.doc_id: row for row in queries.document_languages(spark, corpus).collect()
    }
    is_correct = []
    for row in corpus_rows:
        prediction = predictions[row["doc_id"]]
        text = row["text"] or ""
        assert prediction.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert (prediction.lang_pred == "und") == (not any(map(str.isalpha, text)))
        assert 0 <= prediction.score <= 1
        if prediction.held_out and row["lang"] and prediction.lang_pred != "und":
            is_correct.append(prediction.lang_pred == row["lang"])
    assert len(is_correct) > 30 and np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = documents(["some words"] * 12, lang="learned")
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2:
            row.update(text="qqq xxx", lang="secret")
    make_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "learned"),
        (False, "learned"),
    }


def test_breaks_language_ties_alphabetically(spark):
    tied_df = make_dataframe(
        spark, documents(["same"], lang="b") + documents(["same"], lang="a")
    )
    predictions = identify_languages(tied_df, LanguageModel.fit(tied_df)).collect()
    assert [row[:3] for row in predictions] == [(0, "a", 0.5)] * 2


def test_filters_out_unknown_languages(spark, model):
    df = make_dataframe(
        spark, documents(["abracadabra cab", "中文文本没有学过", "12 34", None])
    )
    assert filter_known_languages(df, model).collect() == df.take(1)
