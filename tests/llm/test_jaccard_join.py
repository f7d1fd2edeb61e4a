"""Test the Jaccard join and connected components against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from riskweave.execution import create_single_partition_df
from riskweave.llm import queries
from riskweave.llm.components import LABELS_SCHEMA, local_labels, merge_component_labels
from riskweave.llm.corpus import materialize
from riskweave.llm.jaccard_join import JaccardJoin, deduplicate_by_component
from tests.llm.corpora import documents, make_dataframe, lower_ascii, split_words


def _shingles(text: str | None, width: int) -> frozenset:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def _expected_similar_pairs(
    sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    scores = {
        (a, b): Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(threshold)
    }


def _connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def _near_duplicate_texts() -> list[str]:
    """Generate near-duplicate clusters over a small vocabulary.

    Within a cluster, edits either apply to the same base text or accumulate from copy to copy.
    """
    rng, texts = random.Random(0), []
    clusters = [(60, 150, False), (40, 60, True), (9, 40, False), (200, 30, True)]
    for length, cluster_size, accumulate_edits in clusters:
        base = [f"w{rng.randrange(30)}" for _ in range(length)]
        for _ in range(cluster_size):
            variant = list(base)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(variant))
                inserted = [f"w{rng.randrange(300)}"] * rng.randint(0, 1)
                variant[pos : pos + rng.randint(0, 1)] = inserted
            texts.append(" ".join(variant))
            base = variant if accumulate_edits else base
    return rng.sample(texts, len(texts))


def test_sample_corpus_components_match_reference(spark, corpus, corpus_rows):
    sets = {row["doc_id"]: _shingles(row["text"], 4) for row in corpus_rows}
    labels = _connected_components(sets, _expected_similar_pairs(sets, "0.85"))
    actual = queries.near_duplicate_components(spark, corpus).collect()
    assert sorted(actual) == [
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sorted(sets)
    ]
    assert any(sets[doc_id] != sets[label] for doc_id, label in labels.items())


@pytest.mark.parametrize(
    ("width", "threshold", "at_scale"), [(3, "0.8", True), (2, "0.5", False)]
)
def test_finds_all_similar_pairs_in_large_near_duplicate_clusters(
    spark, request, monkeypatch, width, threshold, at_scale
):
    if at_scale:
        request.getfixturevalue("no_broadcasts")
        for name in ("MAX_BLOCK_SETS", "BLOCKS_PER_TILE", "POSTINGS_PER_TILE"):
            monkeypatch.setattr(f"riskweave.llm.jaccard_join.{name}", 2)
    texts = _near_duplicate_texts()
    sets = {doc_id: _shingles(text, width) for doc_id, text in enumerate(texts)}
    join = JaccardJoin(make_dataframe(spark, documents(texts)), width, float(threshold))

    representatives = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    membership = {row.doc_id: row.representative for row in join.membership().collect()}
    assert membership == {
        doc_id: representatives[shingles] for doc_id, shingles in sets.items()
    }
    expected = _expected_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives.values()}, threshold
    )
    assert sorted(join.links().collect()) == [
        (*pair, score) for pair, score in expected.items()
    ]
    actual = {row.doc_id: row.component_id for row in join.components().collect()}
    assert actual == _connected_components(
        sets, _expected_similar_pairs(sets, threshold)
    )


def test_templated_pages_are_paired_only_with_base_template(spark, monkeypatch):
    expanded_pairs = []
    original_block_pairs = JaccardJoin._block_pairs

    def spy(join, group_pairs, *args):
        expanded_pairs.extend(group_pairs.collect())
        return original_block_pairs(join, group_pairs, *args)

    monkeypatch.setattr(JaccardJoin, "_block_pairs", spy)
    template = " ".join(f"t{word}" for word in range(40))
    suffixes = (
        [f"p{page}w{word}" for word in range(6 + page % 2)] for page in range(50)
    )
    texts = [template, *(" ".join([template, *suffix]) for suffix in suffixes)]
    edges_df = JaccardJoin(
        make_dataframe(spark, documents(texts)), width=1, threshold=0.8
    ).links()
    assert sorted(edge[:2] for edge in edges_df.collect()) == [
        (0, page) for page in range(1, 51)
    ]
    assert len(expanded_pairs) == 2


def test_threshold_is_inclusive_and_duplicate_rows_are_removed(spark):
    base = "a b c d e f g h"
    rows = documents(
        [base + " i", base, "z " + base + " y", None, "", "x"], first_id=-2
    )
    null_id_rows = documents(["a text without id"], doc_id=None)
    input_df = make_dataframe(spark, rows + rows[:1] + rows[-1:] * 3 + null_id_rows)
    deduped_df = deduplicate_by_component(input_df, width=5, threshold=0.8)
    assert deduped_df.columns == input_df.columns
    assert [row.doc_id for row in deduped_df.sort("doc_id").collect()] == [
        None,
        -2,
        0,
        1,
        2,
        3,
    ]


def test_merges_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("riskweave.llm.components.LINKS_PER_TASK", 120)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, leaf) for leaf in range(200, 300)
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    edges_df = create_single_partition_df(spark, edges, "a long, b long").repartition(6)
    labels_df = merge_component_labels(
        materialize(edges_df.mapInArrow(local_labels, LABELS_SCHEMA))
    )
    assert dict(labels_df.collect()) == _connected_components(
        {node for edge in edges for node in edge}, edges
    )
