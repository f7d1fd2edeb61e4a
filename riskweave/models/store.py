"""Save models as plain Parquet tables, and load them for scoring.

A *model location* is either the path a training job published to, or a directory that directly
contains the tables ``saved_forest``, ``saved_woe_bins`` and ``saved_weights``. In the latter case
the bins belong to the scorecard, missing weights default to 0, and the forest reads raw request
features.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from riskweave.errors import ModelUnavailableError
from riskweave.execution import MAX_BROADCAST_ROWS, collect_bounded
from riskweave.models.forest import Forest
from riskweave.models.scorers import (
    INTERCEPT,
    ForestScorer,
    Scorecard,
    Scorer,
    validate_model_inputs,
)
from riskweave.operators.woe import WoeCoding
from riskweave.schemas import LOGISTIC_REGRESSION, RANDOM_FOREST, REQUEST_FEATURES
from riskweave.sources.releases import Release, find_current_release
from riskweave.sources.tables import SAVED_BINS, SAVED_FOREST, SAVED_WEIGHTS

log = logging.getLogger(__name__)

# Spark error substrings that indicate a missing or corrupt table, as opposed to an unreachable one.
_MISSING_OR_CORRUPT_ERRORS = (
    "PATH_NOT_FOUND",
    "is not a Parquet file",
    "PARQUET_COLUMN_DATA_TYPE_MISMATCH",
)


def save_scorecard(release: Release, scorecard: Scorecard) -> None:
    """Write a scorecard's bins and weights to ``release``."""
    tables = {
        SAVED_BINS.path(LOGISTIC_REGRESSION): scorecard.coding.to_table(release.spark),
        SAVED_WEIGHTS.path(LOGISTIC_REGRESSION): scorecard.weight_table(release.spark),
    }
    release.write_all(tables)
    _record_model_metadata(
        release, LOGISTIC_REGRESSION, scorecard.features, scorecard.coding
    )


def save_forest(
    release: Release, nodes_df: DataFrame, names: Sequence[str], encoding: WoeCoding
) -> DataFrame:
    """Write a forest and its WOE encoding to ``release`` and return the stored nodes."""
    forest_path = SAVED_FOREST.path(RANDOM_FOREST)
    bins_path = SAVED_BINS.path(RANDOM_FOREST)
    release.write_all(
        {forest_path: nodes_df, bins_path: encoding.to_table(release.spark)}
    )
    _record_model_metadata(release, RANDOM_FOREST, names, encoding)
    return release.read(forest_path)


def set_preferred_model(release: Release, model_name: str) -> None:
    """Set the model that ``load_model`` loads from ``release``."""
    release.notes["preferred"] = model_name


def load_scorecard(spark: SparkSession, location: str) -> Scorecard:
    """Load the scorecard from a model location."""
    with _loading_context(LOGISTIC_REGRESSION, location):
        release = find_current_release(spark, location)
        features = _note(release, LOGISTIC_REGRESSION) if release else REQUEST_FEATURES
        model_dir = release.path(LOGISTIC_REGRESSION) if release else location
        weights = dict(
            collect_bounded(
                SAVED_WEIGHTS.read(spark, model_dir), MAX_BROADCAST_ROWS, "weights"
            )
        )
        if None in weights.values():
            raise ModelUnavailableError("a weight is null")
        encoding = _load_coding(SAVED_BINS.read(spark, model_dir), release)
        if release:
            _require_features(features, encoding.codes, "bins")
            _require_features([*features, INTERCEPT], weights, "weights")
        feature_weights = {feature: weights.get(feature, 0.0) for feature in features}
        return Scorecard(encoding, feature_weights, weights.get(INTERCEPT, 0.0))


def load_forest(spark: SparkSession, location: str) -> ForestScorer:
    """Load the random forest from a model location."""
    with _loading_context(RANDOM_FOREST, location):
        if release := find_current_release(spark, location):
            features = _note(release, RANDOM_FOREST)
            encoding = _load_coding(
                release.read(SAVED_BINS.path(RANDOM_FOREST)), release
            )
            _require_features(features, encoding.codes, "bins")
            forest = Forest(release.read(SAVED_FOREST.path(RANDOM_FOREST)), features)
        else:
            forest, encoding = (
                Forest(SAVED_FOREST.read(spark, location), REQUEST_FEATURES),
                None,
            )
        if not forest.tree_count:
            raise ModelUnavailableError("no tree has a root")
        return ForestScorer(forest, encoding)


def load_model(spark: SparkSession, location: str) -> Scorer:
    """Load the release's preferred model, or the forest if the location is a plain directory."""
    with _loading_context("model", location, quiet=True):
        release = find_current_release(spark, location)
        preferred = _note(release, "preferred") if release else RANDOM_FOREST
    return (load_forest if preferred == RANDOM_FOREST else load_scorecard)(
        spark, location
    )


def try_load_model(
    spark: SparkSession, location: str, input_names: Sequence[str] | None = None
) -> Scorer | None:
    """Like ``load_model``, but return ``None`` if the model is missing, corrupt or has no root node.

    Other failures, such as storage errors or exceeded size limits, propagate so that "not loaded"
    responses do not overwrite valid ones. Also raises if the model cannot score the raw features
    in ``input_names``.
    """
    try:
        model = load_model(spark, location)
    except ModelUnavailableError as error:
        log.error("%s", error)
        return None
    validate_model_inputs(model, model.features if input_names is None else input_names)
    return model


def _record_model_metadata(
    release: Release, model_name: str, features: Sequence[str], encoding: WoeCoding
) -> None:
    release.notes.update(
        {model_name: list(features), "is_for_coded_input": encoding.is_for_coded_input}
    )
    set_preferred_model(release, model_name)


def _note(release: Release, key: str) -> str | list[str]:
    if key not in release.notes:
        raise ModelUnavailableError(f"{release.folder} holds none")
    return release.notes[key]


def _load_coding(bins_df: DataFrame, release: Release | None) -> WoeCoding:
    return WoeCoding.from_table(
        bins_df, bool(release and release.notes.get("is_for_coded_input"))
    )


def _require_features(features: Sequence[str], available: dict, what: str) -> None:
    if missing := [feature for feature in features if feature not in available]:
        raise ModelUnavailableError(f"no {what} for {', '.join(missing)}")


@contextmanager
def _loading_context(what: str, location: str, quiet: bool = False) -> Iterator[None]:
    try:
        yield
    except (ModelUnavailableError, json.JSONDecodeError) as error:
        raise ModelUnavailableError(
            f"No usable {what} at {location} ({error})"
        ) from error
    except (PySparkException, Py4JJavaError) as error:
        if not (
            matches := [
                marker for marker in _MISSING_OR_CORRUPT_ERRORS if marker in str(error)
            ]
        ):
            raise
        raise ModelUnavailableError(
            f"No usable {what} at {location} ({matches[0]})"
        ) from error
    if not quiet:
        log.info("Loaded the %s at %s", what, location)
