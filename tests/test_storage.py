"""Tests for checkpoint storage, releases and upserts."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskweave.errors import TooLargeError
from riskweave.execution import (
    collect_bounded,
    materialize,
    get_checkpoint_dir,
    create_single_partition_df,
)
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.woe import WoeCoding
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.processed import ProcessedTable
from riskweave.sources.releases import (
    get_current_release,
    find_current_release,
    publish,
    list_superseded_folders,
)
from tests.support import assert_same_rows


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(4), 3, "rows")


def test_only_successful_publish_replaces_current_release(spark, tmp_path):
    location = str(tmp_path)
    assert find_current_release(spark, location) is None
    with publish(spark, location) as first_release:
        first_release.write("table", spark.range(1))
    with pytest.raises(KeyError), publish(spark, location) as failed_release:
        failed_release.write("table", spark.range(2))
        raise KeyError
    assert get_current_release(spark, location).read("table").count() == 1
    with publish(spark, location) as latest_release:
        latest_release.write("table", spark.range(3))
    assert get_current_release(spark, location).read("table").count() == 3
    assert list_superseded_folders(spark, location) == [
        first_release.folder,
        failed_release.folder,
    ]


def test_commit_skips_abandoned_releases_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    tables = KeyedTables(spark, str(tmp_path), {"table": "id"})
    with tables.commit({"step": 1}):
        (tmp_path / "release-00000002").mkdir()
    stale_tables = KeyedTables(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr("riskweave.sources.files.matching_names")
        with tables.commit({"step": 2}):
            pass
    assert get_current_release(spark, str(tmp_path)).number == 3
    with pytest.raises(FileExistsError), stale_tables.commit({"step": 2}):
        pass


def test_any_customer_id_round_trips_through_processed_csv(spark, tmp_path):
    fragments = [
        "",
        " ",
        "a",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "customer_id",
        "\xe9",
    ]
    ids = sorted({a + b + c for a in fragments for b in fragments for c in fragments})
    schema = "customer_id string, is_high_risk int, features array<double>"
    df = create_single_partition_df(
        spark, ((customer_id, 1, [0.1 + 0.2]) for customer_id in ids), schema
    )
    table = ProcessedTable(FeatureSet(df, ('odd, "name"',)), WoeCoding({}))
    with publish(spark, str(tmp_path)) as release:
        table.write(release)
    assert_same_rows(
        ProcessedTable.read(get_current_release(spark, str(tmp_path))).long(),
        table.long(),
    )


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskweave.sources.keyed.MAX_PARTS", 3)
    rng, expected = random.Random(0), {}
    for step, size in enumerate([4, 4, 4, 5000, 4, 4, 4, 4]):
        changes = [
            (
                key,
                step,
                rng.choice(["update", "delete"]) if key in expected else "insert",
            )
            for key in rng.sample(range(size + 2), size)
        ]
        tables = KeyedTables(spark, str(tmp_path), {"table": "id"})
        with tables.commit({"step": step}):
            tables.upsert(
                "table",
                create_single_partition_df(
                    spark, changes, "id int, step int, action string"
                ),
            )
        for key, _, action in changes:
            expected[key] = step
            if action == "delete":
                del expected[key]
        assert sorted(map(tuple, tables.read("table").collect())) == sorted(
            expected.items()
        )

    reopened = KeyedTables(spark, str(tmp_path))
    active_files = reopened.read("table").inputFiles()
    assert reopened.progress == {"step": step}
    assert len({Path(file).parent for file in active_files}) <= 3
    assert not any(
        folder in file
        for folder in list_superseded_folders(spark, str(tmp_path))
        for file in active_files
    )
