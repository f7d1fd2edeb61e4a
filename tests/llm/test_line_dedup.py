"""Test incremental line deduplication against a full recompute, and check cuckoo filter counts."""

from collections import defaultdict

import numpy as np
import pytest

from riskweave.llm.corpus import WHITESPACE_CHARS
from riskweave.llm.cuckoo import CuckooFilter
from riskweave.llm.line_dedup import LineIndex
from riskweave.sources.keyed import KeyedTables
from tests.llm.corpora import documents, make_dataframe, lower_ascii


def _expected_rows(rows: list[dict]) -> list[tuple]:
    doc_ids_by_key = defaultdict(set)
    doc_lines = [
        (
            row["doc_id"],
            [
                (lower_ascii(x).strip(WHITESPACE_CHARS), x)
                for x in (row["text"] or "").split("\n")
            ],
        )
        for row in rows
    ]
    for doc_id, lines in doc_lines:
        for key, _ in lines:
            doc_ids_by_key[key].add(doc_id)
    expected = []
    for doc_id, lines in doc_lines:
        retained = [
            line
            for key, line in lines
            if len(key) < 10 or min(doc_ids_by_key[key]) == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return sorted(expected)


def _collect_rows(cleaned_df) -> list[tuple]:
    return sorted(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect())


def _random_hashes(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def test_cuckoo_filter_counts_duplicates_and_supports_deletion():
    hashes = _random_hashes(20_000)
    cuckoo = CuckooFilter.with_room_for(27_000)
    cuckoo.insert(np.concatenate([hashes, hashes[:7000]]))
    assert cuckoo.slots.shape == (8192, 4)
    assert cuckoo.copies(hashes[:7000]).min() == 2 and cuckoo.copies(hashes).min() == 1
    assert (cuckoo.copies(_random_hashes(100_000, seed=1)) > 0).mean() < 0.0005
    cuckoo.delete(hashes)
    assert cuckoo.copies(hashes[:7000]).min() == 1
    cuckoo.delete(hashes[:7000])
    assert not cuckoo.slots.any()
    with pytest.raises(KeyError):
        cuckoo.delete(hashes[:1])


def test_cuckoo_filter_over_capacity_has_no_false_negatives():
    hashes = _random_hashes(14)
    cuckoo = CuckooFilter.with_room_for(1)
    cuckoo.insert(hashes)
    restored = CuckooFilter.from_bytes(cuckoo.slots.tobytes(), len(cuckoo.slots))
    assert restored.copies(hashes).min() == 1


def test_incremental_inserts_and_deletes_match_full_recompute(
    spark, corpus_rows, tmp_path
):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), shards=3)

    rows = sorted(corpus_rows, key=lambda row: row["doc_id"])
    open_index().insert(make_dataframe(spark, rows[180:]))
    open_index().insert(make_dataframe(spark, rows[:190] + rows[:5]))
    assert _collect_rows(
        open_index().clean(make_dataframe(spark, rows))
    ) == _expected_rows(rows)

    open_index().delete(
        make_dataframe(spark, rows[:100:2] + documents(["unknown"], first_id=-1))
    )
    updated_row = {**rows[1], "text": rows[150]["text"]}
    open_index().insert(make_dataframe(spark, [updated_row]))
    remaining = [updated_row, *rows[3:100:2], *rows[100:]]
    assert _collect_rows(
        open_index().clean(make_dataframe(spark, remaining))
    ) == _expected_rows(remaining)
    assert set(_expected_rows(remaining[1:])) - set(_expected_rows(rows))

    open_index().delete(make_dataframe(spark, remaining))
    tables = KeyedTables(spark, str(tmp_path))
    assert tables.read("references").isEmpty() and tables.read("documents").isEmpty()
    assert not any(any(row.slots) for row in tables.read("filters").collect())


def test_duplicate_ids_count_once_and_null_id_rows_are_unchanged(spark):
    shared = "a line that is shared"
    rows = (
        documents([f"{shared}\n{shared}", f"x\n{shared}", "only in one document", None])
        * 2
    )
    rows += documents([f"{shared.upper()} \ny"], first_id=1)
    input_df = make_dataframe(spark, rows + documents([shared], doc_id=None))
    cleaned_df = LineIndex(spark).insert_and_clean(input_df)
    assert cleaned_df.columns == [*input_df.columns, "n_dropped"]
    assert _collect_rows(cleaned_df.where("doc_id IS NOT NULL")) == _expected_rows(rows)
    assert _collect_rows(cleaned_df.where("doc_id IS NULL")) == [(None, shared, 1, 0)]
