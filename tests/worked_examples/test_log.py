"""Tests for prediction log summaries, alerts and audits. The invalid log lines are synthetic."""

from datetime import UTC, date, datetime

from tests.odd_tables import START, make_log_line
from tests.worked_examples.rows import at_hour, make_file_lines, make_log_rows


def _make_promotions(*promotions: tuple[int, str, str, float]) -> list[dict]:
    return [
        {
            "promotion_id": promotion_id,
            "model_name": "m",
            "model_version": version,
            "status": status,
        }
        | {"promoted_at": at_hour(hours)}
        for promotion_id, version, status, hours in promotions
    ]


PROMOTIONS = _make_promotions(
    (1, "1", "ACTIVE", 1), (2, "2", "ACTIVE", 1), (3, "2", "ARCHIVED", 2)
)
PREDICTION_LOG_ROWS = make_log_rows(
    {"dataset_id": 1, "confidence": 0.5, "latency_seconds": 3.0},
    {
        "dataset_id": 1,
        "confidence": None,
        "prediction": None,
        "logged_at": at_hour(0.999),
    },
    {"success": False, "prediction": "POOR"},
    {
        "model_version": "2",
        "prediction": "POOR",
        "confidence": 1.0,
        "logged_at": at_hour(1),
    },
    {"model_name": None, "confidence": 0.75, "logged_at": at_hour(24)},
)


def test_hourly_summary_includes_failures_in_latency_but_not_class_counts(run):
    assert run("summary_by_hour", prediction_log=PREDICTION_LOG_ROWS) == [
        (at_hour(0), 3, 2, 1, 2 / 3, 0.5, 1.0, 1, 0, 0, 0),
        (at_hour(1), 1, 1, 0, 1.0, 1.0, 0.0, 0, 0, 1, 0),
        (at_hour(24), 1, 1, 0, 1.0, 0.75, 0.0, 1, 0, 0, 22),
    ]


def test_version_share_counts_only_successes_with_model_name(run):
    assert run("summary_by_model_version", prediction_log=PREDICTION_LOG_ROWS) == [
        (date(2025, 3, 8), "m", "1", 2, 2 / 3, 1, 0.5, 1.5, 1, 0, 0),
        (date(2025, 3, 8), "m", "2", 1, 1 / 3, 0, 1.0, 0.0, 0, 0, 1),
    ]


def test_running_summary_is_cumulative_across_days(run):
    assert run("stream_running_summary", prediction_log=PREDICTION_LOG_ROWS) == [
        (date(2025, 3, 8), 4, 4, 1, 0.75, 0.75, 0.75, 1, 0, 1),
        (date(2025, 3, 9), 1, 5, 1, 0.8, 0.75, 0.6, 2, 0, 1),
    ]


def test_failures_are_grouped_by_exact_first_line_of_error(run):
    failures = [("Late\nat 1", 1, 0), ("Late", 1, 2), ("late", None, 1), (None, 2, 1)]
    rows = [
        {"success": False, "error_message": message, "dataset_id": dataset_id}
        | {"logged_at": at_hour(hours), "latency_seconds": hours}
        for message, dataset_id, hours in failures
    ]
    assert run(
        "failure_reasons",
        prediction_log=make_log_rows(*rows, {"error_message": "Late"}),
    ) == [
        ("Late", 2, 0.5, 1, at_hour(0), at_hour(2), 1.0),
        ("late", 1, 0.25, 0, at_hour(1), at_hour(1), 1.0),
        (None, 1, 0.25, 1, at_hour(1), at_hour(1), 1.0),
    ]


def test_downgrade_is_relative_to_previous_prediction_only(run):
    log = make_log_rows(
        {
            "dataset_id": 1,
            "prediction": "ACCEPTABLE",
            "confidence": None,
            "logged_at": at_hour(1),
        },
        {"dataset_id": 1, "prediction": "POOR"},
        {"dataset_id": 1},
        {"dataset_id": 2, "prediction": "POOR"},
        {"dataset_id": 2, "success": False},
    )
    assert run("latest_prediction_per_dataset", prediction_log=log * 2) == [
        (1, 3, "p0", at_hour(1), "ACCEPTABLE", None, "GOOD", True),
        (2, 1, "p3", START, "POOR", 0.9, None, False),
    ]


def test_prediction_is_stale_at_or_after_next_promotion(run):
    log = make_log_rows(
        {"logged_at": at_hour(0.5)},
        {"logged_at": at_hour(1)},
        {"logged_at": at_hour(1), "model_version": "2"},
        {"logged_at": at_hour(2), "model_version": "2"},
        {"logged_at": at_hour(2), "success": False},
        {"logged_at": at_hour(2), "model_name": None},
    )
    assert run(
        "stale_model_predictions", prediction_log=log * 2, model_promotions=PROMOTIONS
    ) == [
        ("p0", at_hour(0.5), "m", "1", None, None, None, "NO_ACTIVE_MODEL"),
        ("p1", at_hour(1), "m", "1", 2, "m", "2", "WRONG_MODEL"),
        ("p3", at_hour(2), "m", "2", 3, "m", "2", "NO_ACTIVE_MODEL"),
    ]


def test_promotion_period_includes_start_and_excludes_end(run):
    log = make_log_rows(
        {"logged_at": at_hour(0.5)},
        {"logged_at": at_hour(1), "latency_seconds": 1.0},
        {"logged_at": at_hour(1.5), "success": False},
        {"logged_at": at_hour(2)},
        {"logged_at": at_hour(900)},
    )
    promotions = PROMOTIONS + _make_promotions((0, "1", "ACTIVE", 3))
    assert run(
        "production_model_history", prediction_log=log, model_promotions=promotions
    ) == [
        (0, "m", "1", "ACTIVE", at_hour(3), None, 1, 0, 0.0),
        (1, "m", "1", "ARCHIVED", at_hour(1), at_hour(1), 0, 0, None),
        (2, "m", "2", "ARCHIVED", at_hour(1), at_hour(2), 2, 1, 0.5),
        (3, "m", "2", "ARCHIVED", at_hour(2), at_hour(3), 1, 0, 0.0),
    ]


def test_invalid_line_is_reported_and_fails_only_its_own_file(run):
    failed_prediction_line = make_log_line(
        success="No", timestamp="soon", latency_seconds="1.5", confidence=0
    )
    invalid_line = make_log_line(Success=True, confidence=1.01, prediction_id="")
    log_lines = make_file_lines(
        "file_id",
        [make_log_line(confidence=1), failed_prediction_line],
        ["", invalid_line, "{} {}"],
        [" "],
    )
    assert run("log_line_violations", log_lines=log_lines) == [
        (1, 1, "SCHEMA", ["Success", "confidence", "prediction_id"]),
        (1, 2, "MALFORMED", []),
    ]
    assert run("summarize_log_files", log_lines=log_lines) == [
        (0, None, 2, 1, 1, 0.5, 1.0, 1.0),
        (1, 1, None, None, None, None, None, None),
        (2, None, 0, 0, 0, 0.0, None, None),
    ]
    assert run("stream_log_validation", log_lines=log_lines) == [
        (
            0,
            0,
            "accepted",
            None,
            "p",
            datetime(2025, 3, 10, 1, 2, 3, tzinfo=UTC),
            True,
            0.5,
        ),
        (0, 1, "accepted", None, "p", None, False, 1.5),
        (1, 1, "quarantine", "SCHEMA", None, None, None, None),
        (1, 2, "quarantine", "MALFORMED", None, None, None, None),
    ]
