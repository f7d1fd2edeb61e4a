"""Tests that streams produce the same final table regardless of arrival order or crashes."""

import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from riskweave.errors import ModelMismatchError
from riskweave.models import store
from riskweave.models.scorers import Scorecard
from riskweave.operators import export_records
from riskweave.operators.export_records_sql import VALIDATED_LINES_SQL
from riskweave.operators.woe import FeatureCode, WoeCoding
from riskweave.schemas import EXPORT_RECORD
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.releases import publish
from riskweave.sources.tables import (
    EXPORT_LINES,
    REQUEST_OUTCOMES,
    REQUESTS,
    TRANSACTIONS,
    read_transactions,
)
from riskweave.streaming import (
    outcomes,
    outcomes_sql,
    requests,
    requests_sql,
    transactions,
    transactions_sql,
)
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    read_table,
    run_sql,
    make_transaction,
    write_table,
)

_STATEFUL_STREAMS = [
    (transactions.stream_customer_rfm, TRANSACTIONS, transactions_sql),
    (transactions.stream_customer_rescoring, TRANSACTIONS, transactions_sql),
    (transactions.stream_daily_profile, TRANSACTIONS, transactions_sql),
    (requests.score_request_stream, REQUESTS, requests_sql),
    (requests.stream_request_health, REQUESTS, requests_sql),
]


def _split_into_batches(folder: str, table) -> list[list[dict]]:
    rows = read_table(folder, table).to_pylist()
    random.Random(0).shuffle(rows)
    return [rows[part::3] for part in range(3)]


def _wait_until(condition, timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def _make_failing_commit(is_published: bool):
    """Return a commit method that raises just after publishing if `is_published`, otherwise just before."""
    original_commit = KeyedTables.commit

    @contextmanager
    def failing_commit(tables: KeyedTables, progress: dict):
        with original_commit(tables, progress):
            yield
            if not is_published:
                raise RuntimeError("stopped on purpose")
        raise RuntimeError("stopped on purpose")

    return failing_commit


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    _STATEFUL_STREAMS,
    ids=[s[0].__name__ for s in _STATEFUL_STREAMS],
)
def test_processes_rows_exactly_once_across_crashes(
    spark, odd_tables, tmp_path, monkeypatch, job, table, sql
):
    awkward_tables.write_models(tmp_path)
    source = str(tmp_path)
    output = str(tmp_path / "out")
    *interrupted_batches, last_batch = _split_into_batches(odd_tables, table)
    for rows, is_published in zip(interrupted_batches, (True, False)):
        write_table(tmp_path, table, rows)
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTables, "commit", _make_failing_commit(is_published))
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job(spark, source, output)
    write_table(tmp_path, table, last_batch)
    expected = run_sql(getattr(sql, job.__name__.upper()), odd_tables)
    assert_same_rows(job(spark, source, output), expected)
    assert_same_rows(job(spark, source, output), expected)


def test_joins_outcomes_to_replies_in_either_arrival_order(
    spark, odd_tables, tmp_path, monkeypatch
):
    awkward_tables.write_models(tmp_path)
    source = str(tmp_path)
    output = str(tmp_path / "out")
    batches = zip(
        _split_into_batches(odd_tables, REQUESTS),
        _split_into_batches(odd_tables, REQUEST_OUTCOMES),
    )
    for (request_rows, outcome_rows), is_published in zip(batches, (True, True, False)):
        write_table(tmp_path, REQUESTS, request_rows)
        write_table(tmp_path, REQUEST_OUTCOMES, outcome_rows)
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTables, "commit", _make_failing_commit(is_published))
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                outcomes.stream_reply_outcomes(spark, source, output)
    expected = run_sql(outcomes_sql.STREAM_REPLY_OUTCOMES, odd_tables)
    assert_same_rows(outcomes.stream_reply_outcomes(spark, source, output), expected)


def test_parser_drops_request_body(spark, odd_tables):
    assert (
        "body"
        not in requests.parse_new_requests(REQUESTS.stream(spark, odd_tables)).columns
    )


def test_rescoring_tracks_all_model_categories_and_rejects_untracked_ones(
    spark, tmp_path
):
    def publish_model(product_numbers: range) -> None:
        feature_names = [f"product_id_P{number}" for number in product_numbers]
        encoding = WoeCoding(dict.fromkeys(feature_names, FeatureCode([0, 1], [0, 1])))
        with publish(spark, model_path) as release:
            store.save_scorecard(
                release, Scorecard(encoding, dict.fromkeys(feature_names, 0.01), -1.0)
            )

    model_path = str(tmp_path / "model")
    output = str(tmp_path / "out")
    rows = [make_transaction(n, "AB"[n < 100], product_id=f"P{n}") for n in range(310)]
    source = write_table(tmp_path, TRANSACTIONS, rows)
    publish_model(range(300))
    scores_df = transactions.stream_customer_rescoring(
        spark, source, output, model_path
    )
    risk_by_customer = dict(
        scores_df.select("customer_id", "risk_probability").collect()
    )
    assert risk_by_customer == pytest.approx({"A": 1 / (1 + math.exp(-1)), "B": 0.5})
    publish_model(range(299, 301))
    with pytest.raises(ModelMismatchError, match="product_id_P300"):
        transactions.stream_customer_rescoring(spark, source, output, model_path)


def test_running_stream_picks_up_new_files(spark, odd_tables, tmp_path):
    source = str(tmp_path)
    output = str(tmp_path / "out")
    staging_dir = Path(odd_tables) / TRANSACTIONS.file_name
    (tmp_path / TRANSACTIONS.file_name).mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            transactions.stream_customer_rfm, spark, source, output, "1 second"
        )
        try:
            for batch_id, file in enumerate(staging_dir.iterdir()):
                (tmp_path / TRANSACTIONS.file_name / file.name).symlink_to(file)
                _wait_until(
                    lambda: KeyedTables(spark, output).progress.get("batch") == batch_id
                )
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_same_rows(
            future.result(), run_sql(transactions_sql.STREAM_CUSTOMER_RFM, odd_tables)
        )


def test_restart_fails_when_checkpoint_is_missing(spark, odd_tables, tmp_path):
    transactions.stream_customer_rfm(spark, odd_tables, str(tmp_path / "whole"))
    copytree(
        tmp_path / "whole", tmp_path / "tables", ignore=ignore_patterns("progress")
    )
    with pytest.raises(StreamingQueryException, match="is not that of the tables"):
        transactions.stream_customer_rfm(spark, odd_tables, str(tmp_path / "tables"))


def test_ingests_export_lines_exactly_once_across_runs(spark, odd_tables, tmp_path):
    for rows in _split_into_batches(odd_tables, EXPORT_LINES):
        source = write_table(tmp_path, EXPORT_LINES, rows)
        counts_df = transactions.stream_export_ingest(
            spark, source, str(tmp_path / "out")
        )
    assert_same_rows(
        counts_df, run_sql(transactions_sql.STREAM_EXPORT_INGEST, odd_tables)
    )
    expected_valid = run_sql(f"{VALIDATED_LINES_SQL} WHERE status = 'ok'", odd_tables)
    valid_df = read_transactions(spark, str(tmp_path / "out"))
    assert_same_rows(valid_df, expected_valid.select(EXPORT_RECORD.names))
    lines_df = spark.read.parquet(str(tmp_path / "out" / "lines"))
    quarantined_df = export_records.select_quarantined(lines_df).select(
        "line_text", "status"
    )
    expected_invalid = [
        line
        for line in awkward_tables.LINES_WITH_EXPECTED_STATUS
        if line[1] not in ("ok", "skipped")
    ]
    assert sorted(quarantined_df.collect()) == sorted(expected_invalid)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (transactions.stream_customer_rfm, TRANSACTIONS),
        (transactions.stream_export_ingest, EXPORT_LINES),
    ],
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job, table):
    (tmp_path / table.file_name).mkdir()
    original_conf = spark.conf.getAll
    assert job(spark, str(tmp_path)).count() == 0
    assert spark.conf.getAll == original_conf
