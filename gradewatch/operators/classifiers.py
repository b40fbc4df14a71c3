"""Fitted linear and gradient-boosted classifiers, and the shared classifier interface and helpers.

``classify`` takes rows with finite features and adds one probability column per label, the
``prediction`` and its ``confidence``. Labels not seen during training have probability 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.numeric import COMPARISON_DECIMALS, to_double_array
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema

# Linear scores are scaled down by this factor to avoid overflow on inputs near the largest double.
# Scaling by a power of two loses no precision.
_SCORE_UNIT = 2.0**64


class Classifier(Protocol):
    schema: RecordSchema

    def classify(self, df: DataFrame) -> DataFrame: ...


def with_prediction(
    df: DataFrame, schema: RecordSchema, rounded: bool = False
) -> DataFrame:
    """Add the most probable label and its probability, breaking ties alphabetically."""
    probability_cols = {
        label: sql.quoted(name)
        for label, name in sorted(schema.probability_columns.items())
    }
    comparison_exprs = {
        label: f"round({name}, {COMPARISON_DECIMALS})" if rounded else name
        for label, name in probability_cols.items()
    }
    max_probability = f"greatest(0D, {', '.join(comparison_exprs.values())})"

    def select_by_argmax(values: Mapping[str, str]) -> str:
        cases = " ".join(
            f"WHEN {comparison_exprs[label]} THEN {values[label]}"
            for label in probability_cols
        )
        return f"CASE _best {cases} END"

    prediction_cols = {
        "prediction": F.expr(
            select_by_argmax({label: sql.string(label) for label in probability_cols})
        ),
        "confidence": F.expr(select_by_argmax(probability_cols)),
    }
    return (
        df.withColumn("_best", F.expr(max_probability))
        .withColumns(prediction_cols)
        .drop("_best")
    )


def _normalize_and_predict(
    df: DataFrame, labels: Sequence[str], schema: RecordSchema
) -> DataFrame:
    """Normalize the probability columns of ``labels`` to sum to 1, then add the prediction."""
    probability_cols = schema.probability_columns
    total = " + ".join(sql.quoted(probability_cols[label]) for label in labels)
    probabilities = {
        name: F.expr(f"{sql.quoted(name)} / ({total})" if label in labels else "0D")
        for label, name in probability_cols.items()
    }
    return with_prediction(df.withColumns(probabilities), schema)


@dataclass(frozen=True)
class LinearClassifier:
    """A softmax over linear scores, evaluated as plain column arithmetic."""

    intercepts: Mapping[str, float]
    weights: Mapping[str, Sequence[float]]
    schema: RecordSchema = QUALITY_SCHEMA

    def classify(self, df: DataFrame) -> DataFrame:
        # Force codegen to start a new method. A single method for both preprocessing and scoring is
        # too large for the JVM to JIT-compile, and runs several times slower.
        df = sql.with_column_evaluated_once(
            df, "_inputs", F.struct(*self.schema.feature_names)
        )
        inputs = [f"_inputs.{sql.quoted(name)}" for name in self.schema.feature_names]
        scores = {}
        for label, intercept in self.intercepts.items():
            weight_input_pairs = zip(self.weights[label], inputs, strict=True)
            terms = [
                f"{sql.double(weight / _SCORE_UNIT)} * {value}"
                for weight, value in weight_input_pairs
            ]
            score = " + ".join([sql.double(intercept / _SCORE_UNIT), *terms])
            scores[self.schema.probability_columns[label]] = F.expr(score)
        max_score = f"greatest({', '.join(map(sql.quoted, scores))})"
        scale = sql.double(_SCORE_UNIT)
        exp_scores = {
            name: F.expr(f"exp(({sql.quoted(name)} - {max_score}) * {scale})")
            for name in scores
        }
        scored_df = df.withColumns(scores).withColumns(exp_scores).drop("_inputs")
        return _normalize_and_predict(scored_df, list(self.intercepts), self.schema)


@dataclass(frozen=True)
class BoostedClassifier:
    """One-vs-rest gradient-boosted trees, with probabilities normalized to sum to 1."""

    models: Mapping[str, GBTClassificationModel]
    schema: RecordSchema = QUALITY_SCHEMA

    def classify(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "_vector", array_to_vector(to_double_array(self.schema.feature_names))
        )
        for label, model in self.models.items():
            params = {
                model.featuresCol: "_vector",
                model.probabilityCol: "_chances",
                model.rawPredictionCol: "",
                model.predictionCol: "",
            }
            probability = vector_to_array(F.col("_chances"))[1]
            name = self.schema.probability_columns[label]
            df = (
                model.transform(df, params)
                .withColumn(name, probability)
                .drop("_chances")
            )
        return _normalize_and_predict(
            df.drop("_vector"), list(self.models), self.schema
        )
