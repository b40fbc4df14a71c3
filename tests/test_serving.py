"""Tests for review, promotion, scoring and monitoring, each using the previous step's output."""

from datetime import date, timedelta

import pytest

from gradewatch.plans import serving
from gradewatch.plans.drift_sql import DRIFT_REPORT
from gradewatch.plans.monitoring import monitoring_summary
from gradewatch.plans.monitoring_sql import MONITORING_SUMMARY
from gradewatch.plans.scoring_sql import SCORE_AND_LOG_REQUESTS
from gradewatch.streaming.watch import stream_summary_by_window
from tests import odd_tables
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import LABELS, START


def _write_perfect_forest_tables(data_dir, rng, test_label: str | None = None) -> str:
    """Write tables where promotions 1 and 4 predict review labels from ``schema_change_count``.

    If set, ``test_label`` overrides the label of every second review.
    """
    tree = [
        {"node_no": 0, "threshold": 0, "left_no": 1, "right_no": 2},
        {"node_no": 1, "p_good": 1},
        {"node_no": 2, "threshold": 1, "left_no": 3, "right_no": 4},
        {"node_no": 3, "p_acceptable": 1},
        {"node_no": 4, "p_poor": 1},
    ]
    node_defaults = {"tree_no": 0, "feature_name": "schema_change_count"}
    node_defaults |= {"p_good": 0, "p_acceptable": 0, "p_poor": 0}
    reviews = [
        odd_tables.make_record(rng, n, schema_change_count=n % 3)
        for n in range(-30, 30)
    ]
    for index, review in enumerate(reviews):
        review["quality_label"] = (
            test_label if test_label and index % 2 else LABELS[index % 3]
        )
    nodes = [
        {"promotion_id": promotion_id} | node_defaults | node
        for promotion_id in (1, 4)
        for node in tree
    ]
    return odd_tables.write(
        data_dir,
        **odd_tables.build_tables()
        | {"forest_nodes": nodes, "reviewed_records": reviews},
    )


def test_rejected_champion_leaves_production_model_unchanged(
    spark, tmp_path, outputs, rng
):
    data_dir = _write_perfect_forest_tables(tmp_path / "in", rng, test_label="GOOD")
    responses_df = serving.promote_and_serve(spark, data_dir, outputs.path)
    assert {row.promotion_id for row in responses_df.collect()} == {5, None}
    scored_df = responses_df.drop("promotion_id")
    assert_same_rows(
        scored_df, run_sql(SCORE_AND_LOG_REQUESTS, data_dir).select(scored_df.columns)
    )
    metrics = outputs.folder("test").json("metrics").read().first()
    assert (metrics.outcome, metrics.reason.count("below the minimum")) == (
        "REFUSED",
        2,
    )


def test_serving_fails_without_reviews_or_production_model(spark, tmp_path):
    tables = odd_tables.build_tables() | {"reviewed_records": [], "linear_models": []}
    with pytest.raises(ValueError, match="promotion 5 has no stored model"):
        serving.promote_and_serve(spark, odd_tables.write(tmp_path, **tables))


def test_scoring_logs_each_request_exactly_once(spark, data_dir, outputs):
    before, after = serving.score_and_monitor_requests(
        spark, data_dir, outputs.path
    ).collect()
    (summary,) = run_sql(MONITORING_SUMMARY, data_dir).to_pylist()
    for column in summary.keys() & before.asDict().keys():
        assert before[column] == pytest.approx(summary[column])
    assert before.max_psi == pytest.approx(
        max(run_sql(DRIFT_REPORT, data_dir)["psi"].to_pylist())
    )

    predictions = run_sql(SCORE_AND_LOG_REQUESTS, data_dir)["prediction"].to_pylist()
    count_deltas = [new - old for old, new in zip(before[1:6], after[1:6])]
    assert count_deltas == [len(predictions), *map(predictions.count, (None, *LABELS))]
    assert after.production_count - before.production_count == len(
        predictions
    ) - predictions.count(None)
    for row in (before, after):
        breaches = (
            row.failed_count / row.total_count >= threshold
            for threshold in (0.05, 0.15)
        )
        assert row.failure_severity == (None, "WARNING", "CRITICAL")[sum(breaches)]
    rerun_df = serving.score_and_monitor_requests(spark, data_dir, outputs.path)
    assert {row.total_count for row in rerun_df.collect()} == {after.total_count}


def test_served_predictions_are_evaluated_against_latest_valid_label(
    spark, tmp_path, rng
):
    log = [odd_tables.prediction(rng, n, prediction=LABELS[n % 3]) for n in range(31)]
    next_week_prediction = odd_tables.prediction(rng, 2 * 86_400)
    label_events = [(n, 1, LABELS[n % 3]) for n in range(30)]
    label_events += [(0, 0, "POOR"), (1, 2, "poor"), (2, 1, "GOOD")]
    reviews = [
        {
            "record_id": record_id,
            "prediction_id": f"pred_{prediction_no}",
            "quality_label": label,
        }
        | {"labelled_at": START + timedelta(day)}
        for record_id, (prediction_no, day, label) in enumerate(label_events)
    ]
    data_dir = odd_tables.write(
        tmp_path,
        prediction_log=[*log, log[0], next_week_prediction],
        reviewed_records=reviews,
    )
    first_week, second_week = sorted(
        serving.evaluate_served_predictions(spark, data_dir).collect()
    )
    assert (first_week.week_start, first_week.status) == (date(2025, 3, 3), "PASSED")
    assert first_week[3:8] == pytest.approx(
        (31, 30, 29 / 30, (20 / 21 + 1 + 18 / 19) / 3, 1)
    )
    assert second_week[3:] == (1, 0, None, None, None, "INSUFFICIENT_DATA")
