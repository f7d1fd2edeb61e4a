"""End-to-end tests from transactions through model training to scoring, including the CLI."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskweave import cli
from riskweave.errors import ModelMismatchError
from riskweave.operators.export_records_sql import VALIDATED_LINES_SQL
from riskweave.plans import (
    chain,
    evidence,
    evidence_sql,
    features,
    features_sql,
    labels,
    scoring_sql,
)
from riskweave.schemas import LABEL, REQUEST_FEATURES
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.processed import ProcessedTable
from riskweave.sources.releases import get_current_release, find_current_release
from riskweave.sources.tables import (
    EXPORT_LINES,
    REQUEST_OUTCOMES,
    REQUESTS,
    SAVED_CENTRES,
    TRANSACTIONS,
)
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    best_single_feature_auc,
    pairwise_auc,
    read_table,
    run_sql,
    write_table,
)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_processed_dataset_is_encoded_using_its_fitted_clusters(
    spark, request, tables, tmp_path
):
    source = request.getfixturevalue(tables)
    output = str(tmp_path / "out")
    processed_df = evidence.build_processed_dataset(spark, source, output)
    columns = ["customer_id", "cluster_no", LABEL]
    labelled_df = labels.proxy_risk_labels(spark, source)
    assert_same_rows(
        processed_df.select(*columns).distinct(), labelled_df.select(*columns)
    )

    release = get_current_release(spark, output)
    for data_dir, table in ((source, TRANSACTIONS), (release.folder, SAVED_CENTRES)):
        write_table(tmp_path, table, read_table(data_dir, table).to_pylist())
    expected = run_sql(evidence_sql.PROCESSED_DATASET_SAVED_CLUSTERS, str(tmp_path))
    assert_same_rows(processed_df.drop("cluster_no"), expected)
    assert_same_rows(ProcessedTable.read(release).long(), expected)

    selected = release.read("selected_features").sort("feature_no").toPandas()
    header = pd.read_csv(
        next(Path(release.path("processed")).glob("*.csv")), nrows=0
    ).columns
    assert header.tolist() == ["customer_id", *selected.column_name, LABEL]
    assert set(selected.feature) == set(expected["feature"].to_pylist())


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, sample_tables, tmp_path, monkeypatch, trained_on
):
    output = str(tmp_path / "out")

    def get_release_numbers() -> list[int | None]:
        stages = ("ingest", "features", "model", "scores")
        releases = (
            find_current_release(spark, f"{output}/{stage}") for stage in stages
        )
        return [release and release.number for release in releases]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(chain, "ForestTrainer", lambda *_: 1 / 0)
        chain.export_to_risk_scores(spark, sample_tables, output)
    assert get_release_numbers() == [1, 1, None, None]
    scores = chain.export_to_risk_scores(spark, sample_tables, output).toPandas()
    assert get_release_numbers() == [1, 1, 2, 1]
    assert trained_on == [set(scores.customer_id[scores.split == "train"])]

    valid_rows = run_sql(
        f"FROM ({VALIDATED_LINES_SQL}) WHERE status = 'ok'", sample_tables
    )
    pq.write_table(valid_rows, tmp_path / TRANSACTIONS.file_name)
    expected_ids = run_sql(features_sql.CUSTOMER_RFM, str(tmp_path)).drop_null()[
        "customer_id"
    ]
    assert sorted(scores.customer_id) == sorted(expected_ids.to_pylist())
    for _, class_rows in scores.groupby(LABEL):
        assert (class_rows.split == "test").sum() == round(len(class_rows) / 5)
    values = run_sql(features_sql.CUSTOMER_FEATURE_TABLE, str(tmp_path)).to_pandas()
    values = values.pivot(
        index="customer_id", columns="feature", values="feature_value"
    )
    min_auc = (
        best_single_feature_auc(scores[LABEL], values.loc[scores.customer_id]) - 0.05
    )
    test = scores[scores.split == "test"]
    assert pairwise_auc(test[LABEL], test.risk_probability) >= min_auc


def test_pipeline_reruns_when_export_has_new_records(spark, tmp_path):
    for line_id, customer in enumerate(["A", "B"]):
        line = awkward_tables.export_record(CustomerId=customer)
        source = write_table(
            tmp_path, EXPORT_LINES, [{"line_id": line_id, "line_text": line}]
        )
        scores = chain.export_to_risk_scores(spark, source, str(tmp_path / "out"))
        assert scores.count() == line_id + 1


def test_all_customers_are_scored_despite_amount_overflow(spark, tmp_path):
    amounts = ["9" * 400, "-" + "9" * 200, *map(str, range(20))]
    lines = [
        awkward_tables.export_record(
            CustomerId=f"C{n % 11}", Amount=amount, Value=amount
        )
        for n, amount in enumerate(amounts)
    ]
    rows = (
        {"line_id": line_id, "line_text": line} for line_id, line in enumerate(lines)
    )
    scores = chain.export_to_risk_scores(
        spark, write_table(tmp_path, EXPORT_LINES, rows)
    )
    assert scores.where("risk_probability BETWEEN 0 AND 1").count() == 11


def test_trained_model_scores_customers_and_requests_consistently(
    spark, sample_tables, tmp_path, trained_on
):
    features.customer_request_fields(spark, sample_tables, str(tmp_path / "own"))
    payloads = (
        get_current_release(spark, str(tmp_path / "own")).read("requests").toPandas()
    )
    bodies = [
        json.dumps({k: round(v, 6) for k, v in json.loads(b).items()})
        for b in payloads.body[:200]
    ]
    requests = [{"request_id": -1 - i, "body": body} for i, body in enumerate(bodies)]
    source = write_table(
        tmp_path, REQUESTS, requests + read_table(sample_tables, REQUESTS).to_pylist()
    )
    for table in (TRANSACTIONS, REQUEST_OUTCOMES):
        (tmp_path / table.file_name).symlink_to(Path(sample_tables) / table.file_name)

    scores = chain.score_with_built_model(
        spark, source, str(tmp_path / "out")
    ).toPandas()
    customers, responses = (
        group.set_index("subject_id") for _, group in scores.groupby("source")
    )
    assert trained_on == [set(customers.index[customers.split == "train"])]
    customer_scores = customers.risk_probability.reindex(
        payloads.customer_id[:200]
    ).to_numpy()
    request_scores = responses.risk_probability[
        [str(row["request_id"]) for row in requests]
    ].to_numpy()
    assert ((customer_scores == request_scores) | np.isnan(customer_scores)).all()
    validation = run_sql(scoring_sql.VALIDATE_REQUESTS, source).to_pandas()
    assert (
        responses.error[validation.request_id.astype(str)].tolist()
        == validation.error.tolist()
    )

    test = customers[customers.split == "test"]
    outcomes = (
        read_table(source, REQUEST_OUTCOMES).to_pandas().drop_duplicates().dropna()
    )
    labelled = validation.query("is_valid").merge(outcomes)
    risk_scores = responses.risk_probability[labelled.request_id.astype(str)]
    aucs = {
        "customer": pairwise_auc(test.proxy_label, test.risk_probability),
        "request": pairwise_auc(labelled.outcome, risk_scores),
    }
    report = get_current_release(spark, str(tmp_path / "out" / "scores")).read("report")
    assert dict(report.select("source", "roc_auc").collect()) == pytest.approx(aucs)
    assert aucs["customer"] > 0.9
    assert (
        aucs["request"]
        >= best_single_feature_auc(labelled.outcome, labelled[list(REQUEST_FEATURES)])
        - 0.05
    )


def test_cli_builds_trains_and_scores(spark, tiny_tables, tmp_path):
    dataset_dir, model_dir, stream_dir, scores_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    cli.main(["build_processed_dataset", tiny_tables, "--output", dataset_dir], spark)
    cli.main(["train_and_select_model", dataset_dir, "--output", model_dir], spark)

    scoring_args = [tiny_tables, "--model", model_dir, "--output"]
    cli.main(["score_customers_from_transactions", *scoring_args, scores_dir], spark)
    labelled_df = ProcessedTable.read(
        get_current_release(spark, dataset_dir)
    ).coded.rows.select("customer_id", LABEL)
    batch_scores = get_current_release(spark, scores_dir).read("scores")
    scored = batch_scores.drop(LABEL).join(labelled_df, "customer_id").toPandas()
    assert pairwise_auc(scored[LABEL], scored.risk_probability) > 0.9

    cli.main(["stream_customer_rescoring", *scoring_args, stream_dir], spark)
    assert_same_rows(
        KeyedTables(spark, stream_dir).read("scores").drop("last_start"), batch_scores
    )

    with pytest.raises(ModelMismatchError, match="for_requests"):
        cli.main(
            ["score_request_batch", *scoring_args, str(tmp_path / "replies")], spark
        )
    cli.main(
        [
            "build_processed_dataset",
            tiny_tables,
            "--for-requests",
            "--output",
            dataset_dir,
        ],
        spark,
    )
    assert set(
        ProcessedTable.read(get_current_release(spark, dataset_dir)).coded.names
    ) <= set(REQUEST_FEATURES)


def test_segment_and_bin_counts_are_configurable(spark, tiny_tables, tmp_path):
    options = [
        "--segments",
        "4",
        "--bins",
        "3",
        "--seed",
        "7",
        "--output",
        str(tmp_path),
    ]
    cli.main(["build_processed_dataset", tiny_tables, *options], spark)
    release = get_current_release(spark, str(tmp_path))
    assert release.read("cluster_profile").count() == 4
    assert release.read("woe_bins").toPandas().feature.value_counts().max() == 3


def test_cli_writes_job_result_and_lists_all_jobs(spark, odd_tables, tmp_path, capsys):
    cli.main(["classification_metrics", odd_tables, "--output", str(tmp_path)], spark)
    assert get_current_release(spark, str(tmp_path)).read("result").count() == 5
    assert "random_forest" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
