"""Tests for export ingestion and incremental merging of deliveries."""

import os
from datetime import date, datetime

import pytest

from riskweave.operators import export_records
from riskweave.plans import features, features_sql, ingest, ingest_sql
from riskweave.schemas import EXPORT_HEADER, EXPORT_RECORD
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.releases import get_current_release
from riskweave.sources.tables import TRANSACTIONS, read_transactions
from tests import awkward_tables
from tests.awkward_tables import LINES_WITH_EXPECTED_STATUS, export_record
from tests.support import assert_same_rows, run_sql, make_transaction, write_table


def _transactions_loaded_on(*days: int) -> list[dict]:
    return [
        row for row in awkward_tables.transactions() if row["load_date"].day in days
    ]


def _write_csv(directory, *lines: str) -> str:
    (directory / "export.csv").write_bytes("\n".join([*lines, ""]).encode())
    return str(directory / "export.csv")


def test_ingest_assigns_line_statuses_and_quarantines_rejects(
    spark, odd_tables, tmp_path
):
    ingest.ingest_transaction_export(spark, odd_tables, str(tmp_path))
    lines_df = get_current_release(spark, str(tmp_path)).read("lines").sort("line_id")
    assert [row.status for row in lines_df.collect()] == [
        status for _, status in LINES_WITH_EXPECTED_STATUS
    ]
    rejected = [
        (row.line_text, row.status)
        for row in export_records.select_quarantined(lines_df).collect()
    ]
    assert rejected == [
        line for line in LINES_WITH_EXPECTED_STATUS if line[1] not in ("ok", "skipped")
    ]


def test_rerun_overwrites_table_and_quarantine(spark, odd_tables, tmp_path):
    output = str(tmp_path / "out")
    ingest.ingest_transaction_export(spark, odd_tables, output)
    record = export_record(TransactionStartTime="2024-02-29T23:59:59-03:30")
    ingest.ingest_transaction_export(
        spark, _write_csv(tmp_path, EXPORT_HEADER, record, "torn"), output
    )
    [accepted] = read_transactions(spark, output).collect()
    [rejected] = export_records.select_quarantined(
        get_current_release(spark, output).read("lines")
    ).collect()
    assert accepted.start_time == datetime(2024, 3, 1, 3, 29, 59)
    assert rejected[1:] == (f"file:{tmp_path}/export.csv", "torn", "bad_shape")


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    def reorder_fields(line: str, extra_field: str) -> str:
        return ",".join([extra_field, *reversed(line.split(","))])

    timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-03-10 05:30:00.000+03:00",
        "2024-03-10",
        "",
    ]
    records = [
        reorder_fields(export_record(TransactionStartTime=ts), "7") for ts in timestamps
    ]
    df = read_transactions(
        spark, _write_csv(tmp_path, reorder_fields(EXPORT_HEADER, "BatchId"), *records)
    )
    assert df.schema == EXPORT_RECORD
    expected = [datetime(2024, 3, 10, 2, 30)] * 2 + [datetime(2024, 3, 10), None]
    assert df.select("start_time", "amount").collect() == [
        (ts, -10.5) for ts in expected
    ]


def test_csv_and_parquet_inputs_produce_the_same_features(spark, tiny_tables, tmp_path):
    path = str(tmp_path / "transactions.csv")
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    TRANSACTIONS.read(spark, tiny_tables).repartition(2).write.csv(
        path, header=True, **csv_options
    )
    expected = run_sql(features_sql.CUSTOMER_FEATURE_TABLE, tiny_tables)
    assert_same_rows(features.customer_feature_table(spark, path), expected)


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        ([EXPORT_HEADER, export_record(Amount="ten")], "FAILED_READ_FILE"),
        (
            [EXPORT_HEADER, export_record(TransactionStartTime="2023-02-29")],
            "Not a time",
        ),
        (
            [EXPORT_HEADER.replace("Value", "Worth"), export_record()],
            "no field for txn_value",
        ),
    ],
)
def test_csv_schema_mismatch_fails_the_job(spark, tmp_path, lines, message):
    with pytest.raises(Exception, match=message):
        read_transactions(spark, _write_csv(tmp_path, *lines)).collect()


def test_merge_is_idempotent_and_handles_out_of_order_deliveries(
    spark, odd_tables, tmp_path
):
    output = str(tmp_path / "out")
    latest_rows = _transactions_loaded_on(8)
    deliveries = [
        latest_rows[::2],
        _transactions_loaded_on(5, 6, 7),
        _transactions_loaded_on(1, 2, 3, 4, 5),
        latest_rows,
    ]
    for index, rows in enumerate(deliveries):
        source = write_table(tmp_path / str(index), TRANSACTIONS, rows)
        merged_df = ingest.merge_transaction_deliveries(spark, source, output, runs=1)
    assert_same_rows(
        merged_df, run_sql(ingest_sql.MERGE_TRANSACTION_DELIVERIES, odd_tables)
    )
    assert_same_rows(
        read_transactions(spark, output), merged_df.drop("first_load_date")
    )

    release_number = get_current_release(spark, output).number
    ingest.merge_transaction_deliveries(spark, source, output)
    assert get_current_release(spark, output).number == release_number
    assert_same_rows(
        ingest.merge_transaction_deliveries(spark, odd_tables, output), merged_df
    )


def test_merge_detects_same_size_files_and_skips_processed_files(spark, tmp_path):
    def run_merge() -> dict:
        merged_df = ingest.merge_transaction_deliveries(
            spark, source, str(tmp_path / "out")
        )
        return dict(merged_df.select("transaction_id", "txn_value").collect())

    def make_delivery(*values: tuple[int, float]) -> list[dict]:
        return [
            make_transaction(txn_id, "A", txn_value=value) for txn_id, value in values
        ]

    source_dir = tmp_path / "odd name 100%"
    source = write_table(source_dir, TRANSACTIONS, make_delivery((1, 1.0), (2, 2.0)))
    assert run_merge() == {"T1": 1, "T2": 2}

    # Deliberately corrupt the processed file while preserving its size and modification time.
    [processed_file] = (source_dir / TRANSACTIONS.file_name).iterdir()
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_table(source_dir, TRANSACTIONS, make_delivery((3, 3.0), (4, 4.0)))
    assert run_merge() == {"T1": 1, "T2": 2, "T3": 3, "T4": 4}

    write_table(tmp_path, TRANSACTIONS, make_delivery((1, 1.0), (2, 9.0)))
    processed_file.write_bytes(
        next((tmp_path / TRANSACTIONS.file_name).iterdir()).read_bytes()
    )
    assert run_merge() == {"T1": 1, "T2": 9, "T3": 3, "T4": 4}


def test_corrections_retract_max_values_and_drop_customers_without_transactions(
    spark, tmp_path
):
    def refresh(month: int, *rows: tuple) -> dict:
        delivery = (
            make_transaction(
                txn_id, customer, amount=amount, load_date=date(2024, month, 28)
            )
            for txn_id, customer, amount in rows
        )
        source = write_table(tmp_path, TRANSACTIONS, delivery)
        aggregates_df = ingest.incremental_customer_aggregates(
            spark, source, str(tmp_path / "out")
        )
        return {
            row.customer_id: (row.amount_max, row.amount_sum)
            for row in aggregates_df.collect()
        }

    assert refresh(1, (1, "A", 9e9), (2, "A", 0.1), (3, "B", 2.0)).keys() == {"A", "B"}
    assert refresh(2, (1, "C", 1.0), (3, None, 2.0)) == {"A": (0.1, 0.1), "C": (1, 1)}
    assert refresh(3, (4, "B", 5.0), (5, "C", 2.0)) == {
        "A": (0.1, 0.1),
        "B": (5, 5),
        "C": (2, 3),
    }
    assert refresh(3, (6, "C", 4.0), (4, "B", 6.0)) == {
        "A": (0.1, 0.1),
        "B": (6, 6),
        "C": (4, 7),
    }


def test_failed_refresh_leaves_tables_unchanged_and_can_resume(
    spark, odd_tables, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    source = write_table(tmp_path, TRANSACTIONS, _transactions_loaded_on(1, 2, 3, 4))
    ingest.incremental_customer_aggregates(spark, source, output, runs=1)
    snapshot = KeyedTables(spark, output).read("transactions").toArrow()

    write_table(tmp_path, TRANSACTIONS, _transactions_loaded_on(5, 6, 7, 8))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "merge_totals", lambda *_: 1 / 0)
        ingest.incremental_customer_aggregates(spark, source, output, runs=1)
    assert_same_rows(KeyedTables(spark, output).read("transactions"), snapshot)

    resumed_df = ingest.incremental_customer_aggregates(spark, source, output, runs=1)
    assert_same_rows(
        resumed_df, run_sql(ingest_sql.INCREMENTAL_CUSTOMER_AGGREGATES, odd_tables)
    )


def test_aggregates_stay_consistent_when_sharing_output_with_merge_job(
    spark, odd_tables, tmp_path
):
    output = str(tmp_path / "out")
    for days in ((1, 2, 3, 4), (5, 6, 7, 8)):
        source = write_table(tmp_path, TRANSACTIONS, _transactions_loaded_on(*days))
        ingest.merge_transaction_deliveries(spark, source, output, runs=1)
        aggregates_df = ingest.incremental_customer_aggregates(spark, source, output)
    assert_same_rows(
        aggregates_df, run_sql(ingest_sql.INCREMENTAL_CUSTOMER_AGGREGATES, odd_tables)
    )
