"""Classification metrics for any number of models at once.

A single aggregation reduces predictions to one confusion matrix per group, and every metric is
computed from that row. Metrics cover all labels in the schema, including those absent from the
data. A metric with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.numeric import round_for_comparison
from gradewatch.functions.rules import is_label, label_index
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema
from gradewatch.settings import Gate

COUNTS_SCHEMA = "prediction_count bigint, confusion array<bigint>, usable boolean"


def confusion_cell(label_col: str, schema: RecordSchema = QUALITY_SCHEMA) -> Column:
    """Return the row-major confusion matrix index, or null for an unknown label or prediction."""
    row, column = (
        label_index(name, schema.labels) for name in (label_col, "prediction")
    )
    return (row * len(schema.labels) + column).alias("cell")


def count_confusion_cells(
    cells: DataFrame, by: Sequence[str], schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Compute ``prediction_count``, the ``confusion`` counts and a ``usable`` flag per group.

    A group is usable if it is non-empty and every row has a non-null ``cell``.
    """
    counts = sql.array(f"count_if(cell = {i})" for i in range(len(schema.labels) ** 2))
    return cells.groupBy(*by).agg(
        F.expr("count(*) AS prediction_count"),
        F.expr(f"{counts} AS confusion"),
        F.expr("count(*) > 0 AND count(*) = count(cell) AS usable"),
    )


def compute_confusion_counts(
    predictions: DataFrame,
    by: Sequence[str] = (),
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Apply ``count_confusion_cells`` to rows with the schema's label and a ``prediction``."""
    return count_confusion_cells(
        predictions.select(*by, confusion_cell(schema.label, schema)), by, schema
    )


def pooled_confusion_aggregates(schema: RecordSchema = QUALITY_SCHEMA) -> list[Column]:
    """Return aggregate expressions that sum confusion counts across groups."""
    sums = sql.array(f"sum(confusion[{i}])" for i in range(len(schema.labels) ** 2))
    return [
        F.expr("sum(prediction_count) AS prediction_count"),
        F.expr(f"{sums} AS confusion"),
        F.expr("bool_and(usable) AS usable"),
    ]


def _class_metrics_sql(schema: RecordSchema) -> dict[str, dict[str, str]]:
    """Build SQL expressions for each label's metrics from the ``confusion`` column."""
    num_labels = len(schema.labels)
    scores = {}
    for i, label in enumerate(schema.labels):
        true_positives = f"get(confusion, {i * num_labels + i})"
        support = " + ".join(
            f"get(confusion, {i * num_labels + j})" for j in range(num_labels)
        )
        predicted = " + ".join(
            f"get(confusion, {j * num_labels + i})" for j in range(num_labels)
        )
        scores[label] = {
            "precision_score": f"{true_positives} / greatest({predicted}, 1)",
            "recall_score": f"{true_positives} / greatest({support}, 1)",
            "f1_score": f"2 * {true_positives} / greatest({support} + {predicted}, 1)",
            "support": support,
        }
    return scores


def class_metrics(schema: RecordSchema = QUALITY_SCHEMA) -> Column:
    """Return an array with each label's precision, recall, F1 and support."""
    structs = []
    for label, scores in _class_metrics_sql(schema).items():
        fields = ", ".join(f"{value} AS {name}" for name, value in scores.items())
        structs.append(
            f"struct({sql.string(label)} AS {sql.quoted(schema.label)}, {fields})"
        )
    return F.expr(f"if(usable, {sql.array(structs)}, NULL)")


def metric_names(schema: RecordSchema = QUALITY_SCHEMA) -> list[str]:
    """Return the names of the columns added by ``with_metrics``."""
    return [
        "accuracy",
        "precision_macro",
        "recall_macro",
        "f1_macro",
        schema.critical_recall,
    ]


def with_metrics(counts: DataFrame, schema: RecordSchema = QUALITY_SCHEMA) -> DataFrame:
    """Add accuracy, macro-averaged metrics and the critical label's recall; null if not usable."""
    num_labels = len(schema.labels)
    scores = _class_metrics_sql(schema)

    def macro_average(metric: str) -> str:
        return (
            f"({' + '.join(score[metric] for score in scores.values())}) / {num_labels}"
        )

    correct_count = " + ".join(
        f"confusion[{i * num_labels + i}]" for i in range(num_labels)
    )
    metric_exprs = [
        f"({correct_count}) / greatest(prediction_count, 1)",
        macro_average("precision_score"),
        macro_average("recall_score"),
        macro_average("f1_score"),
        scores[schema.critical_label]["recall_score"],
    ]
    metrics = zip(metric_names(schema), metric_exprs)
    return counts.withColumns(
        {name: F.expr(f"if(usable, {value}, NULL)") for name, value in metrics}
    )


def gate_thresholds(
    gate: Gate, schema: RecordSchema = QUALITY_SCHEMA
) -> dict[str, float]:
    """Map each metric column checked by the quality gate to its minimum passing value."""
    return {
        "f1_macro": gate.minimum_f1_macro,
        schema.critical_recall: gate.minimum_critical_recall,
    }


def _describe_shortfall(metric: str, minimum: float) -> Column:
    """Return a struct describing a metric that is below its threshold, or null otherwise."""
    observed = sql.quoted(metric)
    threshold = sql.double(minimum)
    message_template = sql.string(f"{metric} is %.4f, below the minimum of %.4f")
    description = f"""struct({sql.string(metric)} AS metric,
                             {observed} AS observed_value,
                             {threshold} AS threshold_value,
                             format_string({message_template}, {observed}, {threshold}) AS message)"""
    return F.when(round_for_comparison(metric) < minimum, F.expr(description))


def evaluate(
    counts: DataFrame, gate: Gate, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Add the metrics and the quality gate result to confusion counts.

    ``status`` is VALIDATED, REJECTED or INVALID_INPUT. ``shortfalls`` describes each missed
    threshold, and ``rejection_reasons`` lists the failing metrics.
    """
    shortfalls = [
        _describe_shortfall(metric, minimum)
        for metric, minimum in gate_thresholds(gate, schema).items()
    ]
    details = {
        "metrics_by_class": class_metrics(schema),
        "shortfalls": F.when(F.col("usable"), F.array_compact(F.array(*shortfalls))),
    }
    return (
        with_metrics(counts, schema)
        .withColumns(details)
        .selectExpr(
            "*",
            "shortfalls.metric AS rejection_reasons",
            "usable AND size(shortfalls) = 0 AS passed",
            """CASE WHEN NOT usable THEN 'INVALID_INPUT'
                    WHEN size(shortfalls) = 0 THEN 'VALIDATED'
                    ELSE 'REJECTED' END AS status""",
        )
    )


def confusion_matrix_rows(
    counts: DataFrame, by: Sequence[str], schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Expand usable matrices to one row per actual label and one column per predicted label."""
    num_labels = len(schema.labels)
    column_names = schema.per_label("predicted_{}").values()
    rows = []
    for i, label in enumerate(schema.labels):
        cells = ", ".join(
            f"confusion[{i * num_labels + j}] AS {sql.quoted(name)}"
            for j, name in enumerate(column_names)
        )
        rows.append(
            f"struct({sql.string(label)} AS actual_label, {i + 1} AS label_no, {cells})"
        )
    return counts.filter("usable").select(*by, F.expr(f"inline({sql.array(rows)})"))


def format_confusion_matrix(
    counts: DataFrame, by: Sequence[str], schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Format ``confusion_matrix_rows`` for CSV, e.g. row ``actual_GOOD``, column ``predicted_GOOD``."""
    columns = schema.per_label("predicted_{}")
    return confusion_matrix_rows(counts, by, schema).select(
        *by,
        F.expr("concat('actual_', actual_label) AS actual_label"),
        *[
            F.col(sql.quoted(name)).alias(f"predicted_{label}")
            for label, name in columns.items()
        ],
    )


def reviewed_confusion_counts(
    predictions: DataFrame,
    reviews: DataFrame,
    by: Sequence[str],
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Compute confusion counts for deduplicated predictions that have a review with a known label.

    The latest such review is used. ``served_count`` also includes predictions without one.
    """
    valid_reviews = reviews.filter(is_label(schema.label, schema))
    latest_label = F.max_by(schema.label, F.struct("labelled_at", "record_id")).alias(
        schema.label
    )
    labels = valid_reviews.groupBy("prediction_id").agg(latest_label)
    deduplicated_df = predictions.select(
        "prediction_id", "prediction", *by
    ).dropDuplicates(["prediction_id"])
    counts = compute_confusion_counts(
        deduplicated_df.join(labels, "prediction_id", "left"), by, schema
    )
    reviewed_count = "aggregate(confusion, 0L, (so_far, count) -> so_far + count)"
    return counts.selectExpr(
        *map(sql.quoted, by),
        "prediction_count AS served_count",
        f"{reviewed_count} AS prediction_count",
        "confusion",
        f"{reviewed_count} > 0 AS usable",
    )
