"""Analyses of candidate runs' predictions on holdout records.

Predictions may have been written twice, so each analysis deduplicates a run's predictions for the
same record and split.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.rules import is_label
from gradewatch.operators.evaluation import (
    confusion_cell,
    count_confusion_cells,
    pooled_confusion_aggregates,
    with_metrics,
)
from gradewatch.operators.joins import lookup_join
from gradewatch.schema import QUALITY_SCHEMA, TEST, VALIDATION, RecordSchema
from gradewatch.session import materialize
from gradewatch.settings import AlertThresholds

EVALUATION_KEY = ["run_id", "split_name"]
_PREDICTION_KEY = [*EVALUATION_KEY, "record_id"]


def confusion_counts_by_run(
    holdout: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Return the confusion matrix counts for each run and split."""
    cells = holdout.select(*_PREDICTION_KEY, confusion_cell("actual_label", schema))
    return count_confusion_cells(cells.distinct(), EVALUATION_KEY, schema)


def _valid_confusion_cells(
    holdout: DataFrame, runs: DataFrame, run_column: str, schema: RecordSchema
) -> DataFrame:
    """Return predictions with known labels, inner-joined to ``runs`` to add ``run_column``."""
    cells = holdout.select("*", confusion_cell("actual_label", schema)).filter(
        "cell IS NOT NULL"
    )
    return lookup_join(cells, runs.select("run_id", run_column), ["run_id"])


def check_holdout_inputs(
    holdout: DataFrame, runs: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Check that each run and holdout split covers its experiment's records with known labels."""
    experiments = runs.select("run_id", "experiment_id")
    expected_counts = materialize(
        lookup_join(holdout.select(*_PREDICTION_KEY), experiments, ["run_id"])
        .groupBy("experiment_id", "split_name")
        .agg(F.count_distinct("record_id").alias("expected_count"))
    )
    label_columns = {
        "unknown_actuals": "actual_label",
        "unknown_predictions": "prediction",
    }
    observed = (
        holdout.select(
            *_PREDICTION_KEY,
            F.expr("actual_label IS NULL OR prediction IS NULL AS has_null"),
            *[
                F.when(~is_label(name, schema), F.col(name)).alias(name)
                for name in label_columns.values()
            ],
        )
        .distinct()
        .groupBy(*EVALUATION_KEY, *label_columns.values())
        .agg(F.count("*").alias("rows"), F.count_if("has_null").alias("nulls"))
        .groupBy(*EVALUATION_KEY)
        .agg(
            F.sum("rows").alias("prediction_count"),
            F.sum("nulls").alias("null_count"),
            *[
                F.sort_array(F.collect_set(column)).alias(name)
                for name, column in label_columns.items()
            ],
        )
    )
    expected = experiments.withColumn(
        "split_name", F.explode(sql.string_array([VALIDATION, TEST]))
    )
    expected = lookup_join(
        expected, expected_counts, ["experiment_id", "split_name"], "left"
    )
    count_columns = ("prediction_count", "expected_count", "null_count")
    checks = expected.join(observed, EVALUATION_KEY, "left").selectExpr(
        *EVALUATION_KEY,
        *[f"coalesce({name}, 0) AS {name}" for name in count_columns],
        *[f"coalesce({name}, array()) AS {name}" for name in label_columns],
    )
    is_usable = """prediction_count > 0 AND prediction_count = expected_count AND null_count = 0
                AND size(unknown_actuals) + size(unknown_predictions) = 0"""
    return checks.withColumn("usable", F.expr(is_usable))


def head_to_head(
    holdout: DataFrame, runs: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Compare the correctness of each pair of an experiment's runs on their shared records.

    ``holdout`` must contain a single split. Each record is reduced to its pattern, the list of
    every run's prediction for it. Nearly all records share a few patterns, so runs are compared
    once per distinct pattern rather than per record.
    """
    num_labels = len(schema.labels)
    prediction_struct = f"struct(run_id, cell % {num_labels} AS predicted, cell % {num_labels} = cell div {num_labels} AS hit)"
    patterns = (
        _valid_confusion_cells(holdout, runs, "experiment_id", schema)
        .groupBy("experiment_id", "record_id")
        .agg(F.expr(f"sort_array(collect_set({prediction_struct})) AS pattern"))
        .groupBy("experiment_id", "pattern")
        .agg(F.count("*").alias("records"))
    )
    run_pairs = patterns.selectExpr(
        "*", "posexplode(pattern) AS (place, a)"
    ).selectExpr(
        "experiment_id",
        "records",
        "a",
        "explode(slice(pattern, place + 2, size(pattern))) AS b",
    )
    outcomes = {
        "both_right": "a.hit AND b.hit",
        "only_a_right": "a.hit AND NOT b.hit",
        "only_b_right": "NOT a.hit AND b.hit",
        "neither_right": "NOT a.hit AND NOT b.hit",
    }
    pair_keys = [
        F.expr("a.run_id AS run_a"),
        F.expr("b.run_id AS run_b"),
        "experiment_id",
    ]
    return run_pairs.groupBy(*pair_keys).agg(
        F.expr("sum(records) AS shared_count"),
        *[
            F.expr(f"sum(if({condition}, records, 0)) AS {name}")
            for name, condition in outcomes.items()
        ],
        F.expr(
            "sum(if(a.predicted = b.predicted, records, 0)) / sum(records) AS agreement"
        ),
    )


def metrics_by_segment(
    holdout: DataFrame,
    runs: DataFrame,
    records: DataFrame,
    segment_column: str,
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Compute metrics per model type and ``segment_column`` of the records, pooled over runs.

    Counts are aggregated per record before the join, so a record predicted by many runs joins once.
    """
    cells = _valid_confusion_cells(holdout, runs, "model_name", schema)
    deduplicated = cells.select("model_name", *_PREDICTION_KEY, "cell").distinct()
    per_record = count_confusion_cells(
        deduplicated, ["model_name", "record_id"], schema
    )
    per_segment = (
        per_record.join(
            records.select("record_id", segment_column), "record_id", "left"
        )
        .groupBy("model_name", segment_column)
        .agg(F.count("*").alias("record_count"), *pooled_confusion_aggregates(schema))
    )
    return with_metrics(per_segment, schema)


def accuracy_by_confidence_band(
    holdout: DataFrame,
    runs: DataFrame,
    thresholds: AlertThresholds,
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Compute accuracy per model type and confidence band, as defined by the alert thresholds."""
    num_labels = len(schema.labels)
    band = F.expr(f"""CASE WHEN confidence IS NULL THEN 'UNKNOWN'
                 WHEN confidence <= {sql.double(thresholds.critical_confidence)} THEN 'CRITICAL'
                 WHEN confidence <= {sql.double(thresholds.warning_confidence)} THEN 'WARNING'
                 ELSE 'NORMAL' END AS band""")
    per_band = (
        _valid_confusion_cells(holdout, runs, "model_name", schema)
        .select("model_name", *_PREDICTION_KEY, "cell", "confidence")
        .distinct()
        .groupBy("model_name", band)
        .agg(
            F.count("*").alias("prediction_count"),
            F.avg("confidence").alias("average_confidence"),
            F.expr(
                f"count_if(cell % {num_labels} = cell div {num_labels}) / count(*) AS accuracy"
            ),
        )
    )
    model_total = F.sum("prediction_count").over(Window.partitionBy("model_name"))
    share = (F.col("prediction_count") / model_total).alias("share")
    return per_band.select(
        "model_name",
        "band",
        "prediction_count",
        share,
        "average_confidence",
        "accuracy",
    )
