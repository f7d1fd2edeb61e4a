"""Scorecard and random forest risk models. Both take raw features and encode them as needed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.errors import ModelMismatchError
from riskweave.execution import create_single_partition_df
from riskweave.functions.constants import by_slot, constant
from riskweave.models.forest import Forest
from riskweave.models.logistic import LogisticFit
from riskweave.operators.binning import Distribution, Edges, count_rows_per_bin
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.metrics import predicted_label
from riskweave.operators.woe import WoeCoding
from riskweave.schemas import LABEL, LOGISTIC_REGRESSION, RANDOM_FOREST, built_name

INTERCEPT = "intercept"
BASELINE = "baseline"
MODEL_NOT_LOADED = "Model not loaded"
POINTS_AT_EVEN_ODDS = 600
POINTS_TO_HALVE_ODDS = 20


@dataclass(frozen=True)
class Scorecard:
    """Logistic regression on WOE-encoded features."""

    name: ClassVar[str] = LOGISTIC_REGRESSION
    coding: WoeCoding
    weights: dict[str, float]
    intercept: float

    @classmethod
    def from_fit(
        cls, encoding: WoeCoding, names: Sequence[str], fit: LogisticFit
    ) -> "Scorecard":
        *weights, intercept = fit.coefficients.tolist()
        return cls(encoding, dict(zip(names, weights, strict=True)), intercept)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        rows = [*self.weights.items(), (INTERCEPT, self.intercept)]
        return create_single_partition_df(spark, rows, "feature string, weight double")

    def score_coded(self, encoded: FeatureSet) -> DataFrame:
        """Replace each row's encoded features with its ``log_odds`` and ``probability``."""
        log_odds = f"aggregate({self._contributions}, {self.intercept}D, (sum, term) -> sum + term)"
        inputs_df = encoded.select(self.features).rows
        scored_df = inputs_df.selectExpr(
            *encoded.other_columns, f"{log_odds} AS log_odds"
        )
        return scored_df.selectExpr("*", "1 / (1 + exp(-log_odds)) AS probability")

    def risk_factors(self, features: FeatureSet, top_n: int = 3) -> DataFrame:
        """Return each row's top positive log-odds contributions, breaking ties by feature name."""
        encoded = self.coding.transform(
            _select_model_inputs(self, features).with_column("raw", F.col("features"))
        )
        name = f"{constant(self.features, 'array<string>')}[slot]"
        factor = (
            f"named_struct('negated', -term, 'feature', {name}, 'value', raw[slot])"
        )
        factors = f"transform({self._contributions}, (term, slot) -> {factor})"
        top_factors = f"slice(sort_array(filter({factors}, factor -> factor.negated < 0)), 1, {top_n})"
        return encoded.rows.selectExpr(
            "*", f"posexplode({top_factors}) AS (place, factor)"
        ).selectExpr(
            *features.other_columns,
            "place + 1 AS factor_rank",
            "factor.feature",
            "factor.value AS feature_value",
            "-factor.negated AS contribution",
        )

    def points_table(self, labelled: FeatureSet) -> DataFrame:
        """Return each bin's score points, plus its customer count and bad rate in ``labelled``.

        The ``intercept`` row holds the base points that apply to every customer.
        """
        encodings = dict(zip(self.features, self.coding.of(self.features)))
        edges = {
            slot: Edges([None, *encoding.cuts, None], encoding.cuts)
            for slot, encoding in enumerate(encodings.values())
            if encoding.upper_edges
        }
        terms = {
            name: [self.weights[name] * woe for woe in encodings[name].woes]
            for name in encodings
        }
        term = f"{constant(terms, 'map<string, array<double>>')}[feature][bin_no - 1]"
        bins_df = count_rows_per_bin(
            Distribution.of(_select_model_inputs(self, labelled)), edges
        ).selectExpr(
            "* EXCEPT (weight, bad)",
            f"{points(term)} AS points",
            "weight AS customers",
            "try_divide(bad, weight) AS bad_rate",
        )
        intercept_df = labelled.rows.selectExpr(
            f"'{INTERCEPT}' AS feature",
            "1 AS bin_no",
            f"{POINTS_AT_EVEN_ODDS} + {points(f'{self.intercept}D')} AS points",
            "count(*) AS customers",
            f"avg({LABEL}) AS bad_rate",
        )
        return bins_df.unionByName(intercept_df, allowMissingColumns=True)

    @property
    def _contributions(self) -> str:
        weights = constant(list(self.weights.values()), "array<double>")
        return f"zip_with(features, {weights}, (woe, weight) -> weight * woe)"


@dataclass(frozen=True)
class ForestScorer:
    """Random forest on features encoded with ``coding``, or on raw features if it is ``None``."""

    name: ClassVar[str] = RANDOM_FOREST
    forest: Forest
    coding: WoeCoding | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.forest.names

    def score_coded(self, encoded: FeatureSet) -> DataFrame:
        """Replace each row's encoded features with its ``probability``."""
        return self.forest.probabilities(encoded)

    def explain(self, features: FeatureSet) -> DataFrame:
        """Return the ``contribution`` of every raw feature and of the baseline for each row.

        A row's contributions sum to its predicted probability.
        """
        inputs = _select_model_inputs(
            self, features.with_column("raw", F.col("features"))
        )
        df = self.forest.contributions(
            self.coding.transform(inputs) if self.coding else inputs
        )
        indices = constant(
            [*inputs.slots_of(features.names), len(self.features)], "array<int>"
        )
        return df.selectExpr("*", f"posexplode({indices}) AS (slot, place)").selectExpr(
            *features.other_columns,
            f"{by_slot([*features.names, BASELINE], 'string')} AS feature",
            "get(raw, slot) AS feature_value",
            "coalesce(contributions[place], 0D) AS contribution",
        )


Scorer = Scorecard | ForestScorer


def score(model: Scorer, features: FeatureSet) -> DataFrame:
    """Replace each row's raw features with its ``probability`` of high risk."""
    inputs = _select_model_inputs(model, features)
    return model.score_coded(model.coding.transform(inputs) if model.coding else inputs)


def score_requests(model: Scorer | None, requests: FeatureSet) -> DataFrame:
    """Return ``is_high_risk``, ``risk_probability`` and ``error`` for every request.

    Rows with an existing ``error`` keep it and get -1 for both the label and the probability.
    If ``model`` is ``None``, all rows get -1 and ``error`` defaults to ``MODEL_NOT_LOADED``.
    """
    if "error" not in requests.other_columns:
        requests = requests.with_column("error", F.expr("string(NULL)"))
    if model is None:
        error = F.coalesce("error", F.lit(MODEL_NOT_LOADED))
        scored_df = requests.rows.withColumns(
            {"error": error, "probability": F.lit(-1.0)}
        )
    else:
        # Score failed rows on zeros and overwrite their results below to avoid a second scan.
        features_sql = (
            f"if(error IS NULL, features, array_repeat(0D, {len(requests.names)}))"
        )
        scored_df = score(model, requests.with_values(features_sql))
    return scored_df.selectExpr(
        "* EXCEPT (probability)",
        f"if(error IS NULL, {predicted_label('probability')}, -1) AS {LABEL}",
        "if(error IS NULL, probability, -1D) AS risk_probability",
    )


def points(log_odds: str) -> str:
    """Return SQL that converts high-risk log-odds to score points: +20 each time the odds halve."""
    return f"-{POINTS_TO_HALVE_ODDS} * {log_odds} / {math.log(2)}D"


def validate_model_inputs(model: Scorer, names: Sequence[str]) -> None:
    """Raise ``ModelMismatchError`` if the model cannot score the raw features in ``names``."""
    if model.coding and model.coding.is_for_coded_input:
        raise ModelMismatchError(
            "The model was trained on a table that was coded elsewhere. Its bins are unknown, so "
            "it scores coded features only; train on the output of build_processed_dataset."
        )
    available = set(map(built_name, names))
    if missing := [
        name for name in model.features if built_name(name) not in available
    ]:
        raise ModelMismatchError(
            f"The model needs the features {', '.join(missing)}, which this input lacks. To answer "
            "requests, train on a table that was built with for_requests."
        )


def _select_model_inputs(model: Scorer, features: FeatureSet) -> FeatureSet:
    validate_model_inputs(model, features.names)
    return features.select(model.features)
