"""Validation of scoring requests and model inference."""

import itertools
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.json_text import NUMBER, with_json_values
from gradewatch.functions.numeric import all_finite, to_double_array
from gradewatch.functions.rules import broken_rule
from gradewatch.functions.times import timestamped_id
from gradewatch.operators.classifiers import Classifier
from gradewatch.operators.preprocess import Preprocessor
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema
from gradewatch.session import materialize

# More models than this in one pass would make the query plan slow to build and compile.
_MODELS_PER_PASS = 4


@dataclass(frozen=True)
class Model:
    """A classifier and the preprocessor it was trained with."""

    preprocessor: Preprocessor
    classifier: Classifier
    name: str | None = None
    version: str | None = None

    @property
    def schema(self) -> RecordSchema:
        return self.classifier.schema

    def grade(self, df: DataFrame) -> DataFrame:
        """Replace the raw features with class probabilities, ``prediction`` and ``confidence``."""
        scored = self.classifier.classify(self.preprocessor.transform(df))
        return scored.drop(*self.schema.feature_names)

    def identity(self) -> dict[str, Column]:
        """Return the model name and version as literal columns."""
        return {
            "model_name": F.lit(self.name).cast("string"),
            "model_version": F.lit(self.version).cast("string"),
        }


def parse_requests(
    requests: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Parse each JSON ``body`` into feature columns and ``violations`` (field_name, rule).

    A valid body is a strict JSON object with exactly the schema's features, finite and in range.
    """
    names_sql = sql.array(map(sql.string, schema.feature_names))
    parsed = with_json_values(
        requests, "body", dict.fromkeys(schema.feature_names, NUMBER)
    )
    rule_sql = """CASE WHEN array_contains(misfits, name) OR abs(_numbers[i]) = double('inf')
                   THEN 'NOT_A_NUMBER'
                   WHEN _rules[i] IN ('BELOW_MINIMUM', 'ABOVE_MAXIMUM') THEN 'OUT_OF_RANGE'
                   ELSE _rules[i] END"""
    violations_sql = f"""CASE
        WHEN misfits IS NULL THEN array(struct('' AS field_name, 'MALFORMED' AS rule))
        WHEN size(misfits) = 0 AND array_max(_rules) IS NULL AND _finite THEN array()
        ELSE concat(
            filter(transform({names_sql}, (name, i) -> struct(name AS field_name, {rule_sql} AS rule)),
                   violation -> violation.rule IS NOT NULL),
            transform(array_except(misfits, {names_sql}),
                      name -> struct(name AS field_name, 'UNKNOWN_FIELD' AS rule))) END"""
    check_columns = {
        "_numbers": to_double_array(schema.feature_names),
        "_finite": all_finite(schema.feature_names),
        "_rules": F.array(*map(broken_rule, schema.features)),
    }
    validated = parsed.withColumns(check_columns).withColumn(
        "violations", F.expr(violations_sql)
    )
    return validated.drop("body", "misfits", *check_columns)


def score_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Deduplicate and score requests, returning log records with class probabilities.

    An invalid request is a failure with an ``error_message`` and no prediction, model or features.
    A record's ID and timestamp are derived from its request, so rescoring produces the same ID.
    """
    schema = model.schema
    features = F.map_from_arrays(
        sql.string_array(schema.feature_names), to_double_array(schema.feature_names)
    )
    parsed = parse_requests(requests, schema).dropDuplicates(["request_id"])
    scored = model.grade(parsed.withColumn("input_features", features))
    score_columns = ["prediction", "confidence", *schema.probability_columns.values()]
    success_columns = [
        sql.quoted(name)
        for name in (*score_columns, *model.identity(), "input_features")
    ]
    error_sql = "concat_ws(' ', violation.rule, nullif(violation.field_name, ''))"
    message_sql = (
        f"array_join(transform(sort_array(violations), violation -> {error_sql}), ', ')"
    )
    # The hexadecimal request ID is unique, whereas an eight-digit hash could collide.
    prediction_id = timestamped_id(
        "pred", "received_at", F.format_string("%08x", "request_id")
    )
    result_columns = {
        "prediction_id": prediction_id,
        "success": F.expr("size(violations) = 0"),
    }
    return scored.withColumns({**result_columns, **model.identity()}).selectExpr(
        *[sql.quoted(name) for name in requests.columns if name != "body"],
        *result_columns,
        "received_at AS logged_at",
        *[f"if(success, {name}, NULL) AS {name}" for name in success_columns],
        f"if(success, NULL, 'Invalid request: ' || {message_sql}) AS error_message",
    )


def with_latency(scored: DataFrame) -> DataFrame:
    """Materialize scored rows and add the average time per row as ``latency_seconds``."""
    start_time = time.perf_counter()
    materialized = materialize(scored)
    elapsed = time.perf_counter() - start_time
    return materialized.withColumn(
        "latency_seconds", F.lit(elapsed / max(materialized.count(), 1))
    )


def predict_with_models(
    df: DataFrame,
    models: Iterable[tuple[int, Model]],
    id_column: str,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return a ``prediction`` per row and model ID, scoring several models in each pass."""
    batch_results = []
    for batch in itertools.batched(models, _MODELS_PER_PASS):
        scored = df.select(F.struct("*").alias("_row"))
        for i, (_, model) in enumerate(batch):
            inputs = scored.select(
                "*", *[f"_row.{sql.quoted(n)}" for n in model.schema.feature_names]
            )
            scored = model.grade(inputs).selectExpr(
                *scored.columns, f"prediction AS _grade_{i}"
            )
        stack_args = ", ".join(
            f"{model_id}L, _grade_{i}" for i, (model_id, _) in enumerate(batch)
        )
        stack_sql = f"stack({len(batch)}, {stack_args}) AS ({sql.quoted(id_column)}, prediction)"
        batch_results.append(
            scored.selectExpr(
                *[f"_row.{sql.quoted(name)}" for name in keep_columns], stack_sql
            )
        )
    empty_df = df.select(
        *keep_columns, F.expr("0L").alias(id_column), F.expr("'' AS prediction")
    ).limit(0)
    return reduce(DataFrame.unionByName, batch_results, empty_df)
