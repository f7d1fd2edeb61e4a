"""Test source mixing against reference targets, and sampling against inclusion probabilities."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.execution import create_single_partition_df
from riskweave.llm import queries
from riskweave.llm.mixing import apply_mix, plan_mix, compute_source_targets
from tests.llm.corpora import documents, make_dataframe, split_words
from tests.support import assert_same_rows


def _expected_targets(sizes: dict, total: float) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (total - sum(capped.values())) / sum(
            w for n, w in weights.items() if n not in capped
        )
        newly_capped = {
            n: 2 * sizes[n]
            for n in names
            if n not in capped and scale * weights[n] > 2 * sizes[n]
        }
        if not newly_capped:
            return {name: capped.get(name, scale * weights[name]) for name in names}
        capped |= newly_capped


def test_mixed_source_sizes_are_close_to_targets(spark, corpus, corpus_rows, request):
    mix = queries.source_mix(spark, corpus).toArrow()
    mix_by_id = {row["doc_id"]: row for row in mix.to_pylist()}
    sizes = Counter()
    sampled = Counter()
    max_size = Counter()
    for row in corpus_rows:
        size = len(split_words(row["text"]))
        mix_row = mix_by_id[row["doc_id"]]
        assert mix_row["size"] == size and mix_row["taken"] in (0, size, 2 * size)
        sizes[row["source"]] += size
        sampled[row["source"]] += mix_row["taken"]
        max_size[row["source"]] = max(max_size[row["source"]], size)
    targets = _expected_targets(sizes, 1.5 * sizes.total())
    for row in corpus_rows:
        source = row["source"]
        mix_row = mix_by_id[row["doc_id"]]
        assert (mix_row["source_size"], mix_row["target"]) == pytest.approx(
            (sizes[source], targets[source])
        )
        assert (
            abs(sampled[source] - targets[source])
            <= max_size[source] / 2 + targets[source] / 1000
        )

    request.getfixturevalue("no_broadcasts")
    assert_same_rows(queries.source_mix(spark, corpus), mix)


def test_weighted_sample_has_fixed_size_and_expected_inclusion_probabilities(spark):
    priorities = np.tile([1.0, 2.0, 4.0, 40.0], 1000)
    rows = [
        {**row, "n_chars": int(p)}
        for row, p in zip(documents(["a b"] * 4000), priorities)
    ]
    plan = plan_mix(
        make_dataframe(spark, rows),
        total_share=1.6,
        priority=F.col("n_chars"),
        tolerance=1,
    )
    copies = plan.sort("doc_id").toPandas().copies.to_numpy()
    assert copies.sum() == 6400 and set(copies) == {1, 2}
    assert copies.reshape(-1, 4).mean(axis=0) - 1 == pytest.approx(
        [0.2, 0.4, 0.8, 1], abs=0.04
    )
    assert (copies[3::4] == 2).all()


def test_explicit_weights_exclude_unlisted_sources_and_respect_max_copies(spark):
    sizes = [("a", 10), ("b", 100), (None, 100), ("c", 90), ("empty", 0)]
    sizes = create_single_partition_df(spark, sizes, "source string, source_size long")
    targets_df = compute_source_targets(
        sizes, {"a": 1, "b": 1, None: 3, "empty": 5}, total_share=1, max_copies=2
    )
    targets = dict(targets_df.select("source", "target").collect())
    assert targets == pytest.approx({"a": 20, "b": 80, None: 200, "c": 0, "empty": 0})


def test_mix_matches_plan_with_duplicate_rows_and_null_ids(spark):
    rng = random.Random(0)
    rows = documents(["w " * rng.randint(1, 9) for _ in range(30)] + [None], source="s")
    rows += rows[:1] * 15 + documents(["x", "y y", "z"], doc_id=None)
    input_df = make_dataframe(spark, rows)
    plan = plan_mix(input_df)
    mixed_df = apply_mix(input_df, plan)
    planned_counts = Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert mixed_df.columns == input_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
