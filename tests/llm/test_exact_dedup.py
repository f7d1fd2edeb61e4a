"""Test streaming exact deduplication against an in-memory batch reference."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from riskweave.llm.corpus import DOCUMENTS
from riskweave.llm.exact_dedup import ExactDedup
from tests.llm.corpora import documents, make_dataframe, split_words
from tests.support import write_table


def _expected_dedup_rows(rows: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row["text"] or ""), row["doc_id"])):
        groups["".join(split_words(row["text"]))].append(row["doc_id"])
    return sorted(
        (doc_id, doc_ids[0], len(doc_ids), rank == 0)
        for doc_ids in groups.values()
        for rank, doc_id in enumerate(doc_ids)
    )


def _run_dedup_stream(spark, data_dir, **options) -> list[tuple]:
    dedup = ExactDedup(spark, str(data_dir / "state"), **options)
    result_df = dedup.consume(DOCUMENTS.stream(spark, str(data_dir))).verdicts()
    return [row[:4] for row in result_df.sort("doc_id", "keep_id", "kept").collect()]


def test_resolves_hash_collisions_across_batches_and_after_crash(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "odd name 100%"
    rng = random.Random(0)
    rows = documents(
        f"text{' ' * rng.randint(0, 2)}{rng.randrange(150)}" for _ in range(300)
    )
    rows = rng.sample(
        rows + rows[:20] + documents([None, "", " \n"], first_id=300), 323
    )
    write_table(data_dir, DOCUMENTS, rows[:60])
    assert _run_dedup_stream(spark, data_dir, digest_bytes=1) == _expected_dedup_rows(
        rows[:60]
    )

    write_table(data_dir, DOCUMENTS, rows[60:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ExactDedup, "_fetch", lambda *_: 1 / 0)
        _run_dedup_stream(spark, data_dir, digest_bytes=1)
    assert _run_dedup_stream(spark, data_dir, digest_bytes=1) == _expected_dedup_rows(
        rows
    )


def test_verifies_digest_match_against_document_from_earlier_batch(spark, tmp_path):
    digests = (
        spark.range(60)
        .selectExpr("id", "left(sha2(string(id), 256), 2) AS digest")
        .toPandas()
    )
    colliding_texts = next(
        ids.astype(str).tolist()
        for _, ids in digests.groupby("digest").id
        if len(ids) > 1
    )
    for row in documents(colliding_texts[:2]):
        write_table(tmp_path, DOCUMENTS, [row])
        actual = _run_dedup_stream(spark, tmp_path, digest_bytes=1)
    assert actual == [(0, 0, 1, True), (1, 1, 1, True)]


def test_prefers_non_null_id_on_ties_and_preserves_extra_columns(spark, tmp_path):
    rows = documents(["a b"], doc_id=None) + documents(["ab "], first_id=5)
    make_dataframe(spark, rows).write.parquet(str(tmp_path / DOCUMENTS.file_name))
    assert _run_dedup_stream(spark, tmp_path) == [(None, 5, 2, False), (5, 5, 2, True)]
    deduped_df = ExactDedup(spark, str(tmp_path / "state")).kept_documents(
        "text string, locator string"
    )
    assert deduped_df.collect() == [("ab ", "extra")]


def test_scans_batch_once_and_persists_state_to_disk(
    spark, tmp_path, monkeypatch, capsys
):
    original_record = ExactDedup._record

    def record_and_explain(dedup: ExactDedup, batch_df) -> None:
        original_record(dedup, batch_df)
        spark.streams.active[0].explain()

    monkeypatch.setattr(ExactDedup, "_record", record_and_explain)
    write_table(tmp_path, DOCUMENTS, documents(["a"]))
    assert _run_dedup_stream(spark, tmp_path) == [(0, 0, 1, True)]
    assert capsys.readouterr().out.count("FileScan") == 1
    assert any((tmp_path / "state" / "progress" / "state").rglob("1.zip"))
