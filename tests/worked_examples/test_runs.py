"""Tests for evaluating candidate runs on holdout predictions."""

import pytest

RUNS = [{"run_id": n, "experiment_id": "e", "model_name": "m"} for n in (1, 2)]
_COLUMNS = ("run_id", "record_id", "actual_label", "prediction", "confidence")
_ROWS = [
    (1, 0, "GOOD", "GOOD", 0.71),
    (1, 1, "GOOD", "POOR", 0.7),
    (1, 2, "POOR", "POOR", 0.5),
    (2, 0, "GOOD", "GOOD", None),
    (2, 1, "good", None, 1.0),
]
HOLDOUT = [dict(zip(_COLUMNS, row), split_name="test") for row in _ROWS * 2]


def test_evaluation_requires_all_records_and_known_labels(run):
    assert run(
        "check_evaluation_input", candidate_runs=RUNS, holdout_predictions=HOLDOUT
    ) == [
        (1, "test", 3, 3, 0, [], [], True),
        (1, "validation", 0, 0, 0, [], [], False),
        (2, "test", 2, 3, 1, ["good"], [], False),
        (2, "validation", 0, 0, 0, [], [], False),
    ]


def test_missing_class_scores_zero_and_invalid_run_is_excluded(run):
    assert run("metrics_by_class", holdout_predictions=HOLDOUT) == [
        (1, "test", "ACCEPTABLE", 0.0, 0.0, 0.0, 0),
        (1, "test", "GOOD", 1.0, 0.5, 2 / 3, 2),
        (1, "test", "POOR", 0.5, 1.0, 2 / 3, 1),
    ]


def test_dataset_metrics_aggregate_runs_by_model(run):
    tables = {"candidate_runs": RUNS, "holdout_predictions": HOLDOUT}
    records = [{"record_id": 0, "dataset_id": 7}, {"record_id": 1}]
    assert run("evaluation_by_dataset", quality_records=records, **tables) == [
        ("m", 7, 2, 1, 1.0, 1 / 3, 0.0),
        ("m", None, 2, 2, 0.5, pytest.approx(2 / 9), 1.0),
    ]


def test_confidence_band_upper_bound_is_inclusive(run):
    assert run(
        "accuracy_by_confidence", candidate_runs=RUNS, holdout_predictions=HOLDOUT
    ) == [
        ("m", "CRITICAL", 1, 0.25, 0.5, 1.0),
        ("m", "NORMAL", 1, 0.25, 0.71, 1.0),
        ("m", "UNKNOWN", 1, 0.25, None, 1.0),
        ("m", "WARNING", 1, 0.25, 0.7, 0.0),
    ]


def test_run_pairs_are_compared_on_validation_records_scored_by_both(run):
    predictions_by_run = {
        1: ["GOOD", "GOOD", "POOR", "POOR", "POOR", "GOOD"],
        2: ["GOOD", "POOR", "GOOD", "POOR", "ACCEPTABLE", "good"],
        3: ["GOOD"],
    }
    rows = [
        {"run_id": run_id, "split_name": split, "record_id": record_id}
        | {"actual_label": "GOOD", "prediction": prediction}
        for run_id, predictions in predictions_by_run.items()
        for record_id, prediction in enumerate(predictions)
        for split in ("validation", "validation", "test")
    ]
    runs = [
        {"run_id": n, "experiment_id": experiment_id}
        for n, experiment_id in enumerate("eeEe", start=1)
    ]
    pairs = run("compare_run_pairs", candidate_runs=runs, holdout_predictions=rows)
    assert pairs == [(1, 2, "e", 5, 1, 1, 1, 2, 0.4)]
