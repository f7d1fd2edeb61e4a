"""Shared fixtures for the Spark session and the input table directories."""

import os

import pytest

from riskweave.models.forest_training import ForestTrainer
from riskweave.plans import training
from riskweave.session import create_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a daylight saving time zone. Results must not depend on the zone."""
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Sample data for a few thousand customers, with typical data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    """Sample data for a few hundred customers, for tests that run a job several times."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Small tables in which most rows are edge cases."""
    return awkward_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Saved models with empty transaction, request, customer and score tables."""
    return awkward_tables.write_models_only(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def trained_on(monkeypatch) -> list[set[str]]:
    """Record the customer ids passed to each model trainer during the test."""
    training_ids = []

    def install_spy(target: object, name: str, arg_index: int) -> None:
        original = getattr(target, name)

        def spy(*args):
            training_ids.append(
                {row.customer_id for row in args[arg_index].rows.collect()}
            )
            return original(*args)

        monkeypatch.setattr(target, name, spy)

    install_spy(ForestTrainer, "__init__", 1)
    install_spy(training, "tune_logistic", 0)
    install_spy(training, "fit_boosted_trees", 0)
    return training_ids


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Keep small tables spread over many partitions to simulate large ones."""
    monkeypatch.setattr("riskweave.execution.MIN_BYTES_PER_TASK", 1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def tiny_limits(monkeypatch, many_partitions):
    """Lower the size limits so that small tables exercise the large-scale code paths."""
    limits = {
        "execution.MAX_BROADCAST_ROWS": 0,
        "execution.FAN_IN": 2,
        "models.forest.MAX_BROADCAST_NODES": 0,
        "models.forest.NODES_PER_BUNDLE": 40,
        "models.forest.ROWS_PER_BUNDLE_COPY": 50,
        "operators.categories.MAX_FREQUENT_VALUES": 5,
        "operators.prefilter.FILTER_WORDS": 3,
        "operators.quantiles.MAX_ROWS_BY_VALUE": 1,
        "operators.quantiles.PARTS_PER_CELL": 4,
        "operators.sparse_features.FEATURES_PER_PAGE": 5,
        "operators.sparse_features.MAX_COUNTERS": 3,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"riskweave.{name}", value)
