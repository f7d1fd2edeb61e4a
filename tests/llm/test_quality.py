"""Test quality counts against plain Python, and thresholds on groups with distinct distributions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import quality, queries
from tests.llm.corpora import (
    documents,
    make_dataframe,
    generate_fuzz_texts,
    split_words,
)
from tests.support import assert_same_rows, run_sql


def _counts(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _random_text(rng: random.Random, word_length: int) -> str:
    lengths = (word_length + rng.randint(-1, 1) for _ in range(60))
    return " ".join("".join(rng.choices("abcdefgh", k=length)) for length in lengths)


def test_counts_match_python_reference(spark, corpus_rows, capsys):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "a ", "b\n", " "], k=length)) for length in range(80)
    ]
    rows = corpus_rows + documents(generate_fuzz_texts(300) + repetitive, first_id=2000)
    quality_df = quality.assess_quality(make_dataframe(spark, rows + rows[:3]))
    quality_df.explain()
    assert "NestedLoop" not in capsys.readouterr().out
    actual = quality_df.collect()
    expected = [(row["doc_id"], *_counts(row["text"])) for row in rows + rows[:3]]
    assert sorted(row[:6] for row in actual) == sorted(expected)
    for row in actual:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and not row.outliers)


def test_merged_sketches_match_global_sketch_and_are_accurate(spark):
    signals = {"ratio": quality.QualitySignal("top", "n_words", 0)}
    metrics = spark.range(1, 3001).selectExpr(
        "id % 7 AS source", "id * id AS top", "9 AS n_words"
    )
    merged = quality.merge(
        quality.build_quantile_sketches(metrics, ["source"], signals), []
    )
    assert_same_rows(merged, quality.build_quantile_sketches(metrics, [], signals))
    [actual] = quality.estimate_quartiles(merged, []).collect()
    assert (actual.q25, actual.q75) == pytest.approx(
        np.array([750, 2250]) ** 2 / 9, rel=0.0101
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_outlier_thresholds_depend_on_language_and_source(spark):
    rng, rows = random.Random(0), []
    groups = [
        ("xx", "long", 12, 50),
        ("xx", "short", 4, 50),
        (None, None, 4, 200),
        ("yy", "a", 12, 40),
    ]
    for lang, source, length, count in groups:
        rows += documents(
            [_random_text(rng, length) for _ in range(count)],
            len(rows),
            lang=lang,
            source=source,
        )
    test_groups = [
        ("xx", "long"),
        ("xx", "short"),
        (None, None),
        ("yy", "rare"),
        (None, "rare"),
    ]
    test_rows = [
        row
        for i, (lang, source) in enumerate(test_groups)
        for row in documents(
            [_random_text(random.Random(1), 12)], 1000 + i, lang=lang, source=source
        )
    ]
    input_df = make_dataframe(spark, rows + test_rows)
    quality_df = quality.assess_quality(input_df)
    assert quality.filter_by_quality(input_df, quality_df).count() == len(rows) + 2
    actual = quality_df.sort("doc_id").collect()
    assert all(row.kept for row in actual[:-5])
    assert [row.outliers for row in actual[-5:]] == [
        [],
        ["word_length"],
        ["word_length"],
        [],
        ["word_length"],
    ]


def test_quality_filter_agrees_with_sample_corpus_labels(spark, sample_tables):
    labels = run_sql("SELECT doc_id, quality FROM labels", sample_tables).to_pandas()
    quality_df = queries.document_quality(spark, sample_tables).where(
        F.col("n_words") >= 20
    )
    pass_rates = quality_df.toPandas().merge(labels).groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
