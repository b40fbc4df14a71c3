"""Tests for evaluation metrics, the quality gate, candidate ranking and promotion outputs."""

import json

import pytest

from gradewatch.operators.evaluation import evaluate
from gradewatch.plans import evaluation
from gradewatch.session import create_small_df
from gradewatch.settings import Gate, Settings


def _evaluate(spark, confusion: list[int], gate: Gate):
    counts = {
        "confusion": confusion,
        "prediction_count": sum(confusion),
        "usable": True,
    }
    schema = "confusion array<bigint>, prediction_count bigint, usable boolean"
    return evaluate(create_small_df(spark, [counts], schema), gate).first()


def test_metrics_match_expected_values_with_missing_class(spark):
    result = _evaluate(spark, [3, 1, 0, 2, 4, 0, 0, 0, 0], Gate())
    assert result.accuracy == pytest.approx(0.7)
    assert result.precision_macro == pytest.approx((3 / 5 + 4 / 5) / 3)
    assert result.recall_macro == pytest.approx((3 / 4 + 4 / 6) / 3)
    assert result.f1_macro == pytest.approx((6 / 9 + 8 / 11) / 3)
    assert result.rejection_reasons == ["f1_macro", "poor_recall"]
    assert (
        result.shortfalls[0].message
        == "f1_macro is 0.4646, below the minimum of 0.8000"
    )


def test_quality_gate_thresholds_are_inclusive(spark):
    confusion_70_percent = [7, 3, 0, 0, 7, 3, 3, 0, 7]
    assert _evaluate(spark, confusion_70_percent, Gate(0.7, 0.7)).status == "VALIDATED"
    below_threshold = _evaluate(spark, confusion_70_percent, Gate(0.7, 0.700001))
    assert below_threshold.rejection_reasons == ["poor_recall"]


def test_reports_are_saved_for_all_runs(spark, sample_dir, outputs):
    matrix_df = evaluation.confusion_matrix(spark, sample_dir, outputs.path)
    csv_df = outputs.csv("confusion_matrix").read()
    assert csv_df.columns[-3:] == [
        "predicted_GOOD",
        "predicted_ACCEPTABLE",
        "predicted_POOR",
    ]
    assert [row.actual_label for row in csv_df.take(2)] == [
        "actual_GOOD",
        "actual_ACCEPTABLE",
    ]
    assert csv_df.count() == matrix_df.count()

    ranking_df = evaluation.compare_candidate_runs(spark, sample_dir, outputs.path)
    assert outputs.csv("comparison_table").read().count() == ranking_df.count()

    evaluation.evaluate_classifiers(spark, sample_dir, outputs.path)
    documents = [
        json.loads(row[0]) for row in outputs.json("evaluations").read_lines().collect()
    ]
    shortfalls = [
        shortfall
        for document in documents
        for shortfall in document["shortfalls"] or []
    ]
    assert shortfalls
    assert all(
        shortfall["observed_value"] < shortfall["threshold_value"]
        for shortfall in shortfalls
    )


def test_promotion_records_only_promoted_models_and_reports_rejection_reasons(
    spark, sample_dir, outputs
):
    for _ in range(2):
        decisions = evaluation.promote_champion(
            spark, sample_dir, outputs.path
        ).collect()
    promoted_ids = sorted(
        row.experiment_id for row in decisions if row.outcome == "PROMOTED"
    )
    records = outputs.json("production_records").read().collect()
    assert sorted(record.experiment_id for record in records) == promoted_ids
    assert all(
        r.status == "ACTIVE" and r.f1_macro >= 0.8 and r.promoted_at for r in records
    )

    metrics_df = outputs.folder("test").json("metrics").read()
    rejected_rows = metrics_df.filter(
        "outcome = 'REFUSED' AND f1_macro IS NOT NULL"
    ).collect()
    assert rejected_rows
    for row in rejected_rows:
        assert ("f1_macro" in row.reason) == (row.f1_macro < 0.8)
        assert ("poor_recall" in row.reason) == (row.poor_recall < 0.85)
    matrices_df = outputs.folder("test").csv("confusion_matrix").read()
    assert matrices_df.count() == 3 * (len(promoted_ids) + len(rejected_rows))


def test_rerun_with_stricter_gate_removes_rejected_production_records(
    spark, sample_dir, outputs
):
    first_run_df = evaluation.promote_champion(spark, sample_dir, outputs.path)
    strict_settings = Settings(promotion_gate=Gate(0.92, 0.92))
    second_run_df = evaluation.promote_champion(
        spark, sample_dir, outputs.path, strict_settings
    )
    before_df, after_df = (
        df.filter("outcome = 'PROMOTED'") for df in (first_run_df, second_run_df)
    )
    assert 0 < after_df.count() < before_df.count()
    records_df = outputs.json("production_records").read().select("experiment_id")
    assert sorted(records_df.collect()) == sorted(
        after_df.select("experiment_id").collect()
    )
