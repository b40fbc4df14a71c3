"""Tests for drift detection across segments, time periods, predicted classes and other tables."""

import math
from datetime import date, datetime

import pytest

from tests.odd_tables import FEATURES, INF, NAN, START
from tests.worked_examples.rows import features, at_hour, make_file_lines, make_log_rows

# Population stability index (PSI) for ten equal-frequency reference bins when all production
# values fall in one bin.
ONE_BIN_PSI = 0.9 * math.log(10) + 9 * (0.1 - 1e-6) * math.log(1e5)
# Population standard deviation of the integers 1 to 30.
EXPECTED_STDDEV = math.sqrt(899 / 12)


def test_dataset_drift_uses_only_its_own_history_as_reference(run):
    reference_values = {
        1: range(1, 31),
        2: range(101, 131),
        3: range(1, 30),
        None: range(1, 31),
    }
    production_values = {1: [105] * 30, 2: range(101, 131), 3: range(1, 31), 4: [1]}
    records = [
        {"dataset_id": dataset_id} | features(n)
        for dataset_id, values in reference_values.items()
        for n in values
    ]
    inputs = [
        (dataset_id, features(n))
        for dataset_id, values in production_values.items()
        for n in values
    ]
    log = make_log_rows(
        *(
            {"dataset_id": dataset_id, "input_features": input_features}
            for dataset_id, input_features in inputs
        )
    )
    assert run("drift_by_dataset", quality_records=records, prediction_log=log) == [
        (1, 30, 30, 1, 0, 9, pytest.approx(ONE_BIN_PSI), "DRIFTED"),
        (2, 30, 30, 0, 0, 10, 0.0, "STABLE"),
        (3, 29, 30, 0, 0, 0, None, "INSUFFICIENT_DATA"),
        (4, 0, 1, 0, 0, 0, None, "INSUFFICIENT_DATA"),
    ]


def test_trailing_week_spans_seven_calendar_days(run):
    values_by_day = {0: range(1, 30), 6: [30], 7: [30] * 29}
    inputs = [
        (at_hour(24 * day), features(n))
        for day, values in values_by_day.items()
        for n in values
    ]
    log = make_log_rows(
        *(
            {"logged_at": logged_at, "input_features": input_features}
            for logged_at, input_features in inputs
        )
    )
    records = [features(n) for n in range(1, 31)]
    drift_rows = run("drift_trailing_week", quality_records=records, prediction_log=log)
    assert sorted(
        (day, *rest) for day, feature, *rest in drift_rows if feature == "row_count"
    ) == [
        (date(2025, 3, 8), 29, None, "INSUFFICIENT_DATA", None),
        (date(2025, 3, 14), 30, 0.0, "STABLE", "INSUFFICIENT_DATA"),
        (date(2025, 3, 15), 30, pytest.approx(ONE_BIN_PSI), "DRIFTED", "STABLE"),
    ]


def test_production_features_exclude_failures_and_incomplete_inputs(run):
    log = make_log_rows(
        {"input_features": features(-5), "prediction": None},
        {"input_features": features(), "success": False},
        *(
            {"input_features": features(outlier_ratio=value)}
            for value in (None, NAN, INF)
        ),
    )
    assert (
        run("production_features", prediction_log=log * 2)
        == [("p0", START, -5, *[1] * 9)] * 2
    )


def test_each_model_version_is_compared_with_full_reference(run):
    shifted_inputs = [{"input_features": features(30)}] * 30
    log = make_log_rows(
        *shifted_inputs, {"input_features": features(2), "model_version": None}
    )
    reference = [features(n) for n in range(1, 31)]
    drift_rows = run(
        "drift_by_model_version", quality_records=reference, prediction_log=log
    )
    expected_metrics = map(pytest.approx, (14.5 / EXPECTED_STDDEV, ONE_BIN_PSI))
    assert [row for row in drift_rows if row[2] == "row_count"] == [
        ("m", "1", "row_count", 30, 30.0, *expected_metrics, "DRIFTED"),
        ("m", None, "row_count", 1, 2.0, None, None, "INSUFFICIENT_DATA"),
    ]


def test_predicted_class_distribution_is_compared_with_valid_labels(run):
    reference = [{"quality_label": label} for label in ("GOOD", "POOR", "poor", None)]
    log = make_log_rows(
        *[{}] * 21, *[{"prediction": "POOR"}] * 9, {"logged_at": at_hour(24)}
    )
    assert run(
        "predicted_class_drift", quality_records=reference, prediction_log=log
    ) == [
        (
            date(2025, 3, 8),
            30,
            0.7,
            0.0,
            0.3,
            pytest.approx(0.2 * math.log(7 / 3)),
            "WARNING",
        ),
        (date(2025, 3, 9), 1, 1.0, 0.0, 0.0, None, "INSUFFICIENT_DATA"),
    ]


def test_line_items_on_cutoff_date_count_as_production(run):
    shipments = [(datetime(1998, 6, 30, 23, 59), n) for n in range(1, 31)]
    shipments += [(datetime(1998, 7, 1), 30)] * 30 + [(None, 1)]
    defaults = {"l_extendedprice": 1, "l_discount": 1, "l_tax": 1}
    line_items = [
        defaults | {"l_shipdate": ship_date, "l_quantity": n}
        for ship_date, n in shipments
    ]
    *_, quantity_row, tax_row = run("table_drift", lineitem=line_items)
    expected_metrics = map(pytest.approx, (14.5 / EXPECTED_STDDEV, ONE_BIN_PSI))
    assert quantity_row == (
        "l_quantity",
        10,
        30,
        30,
        15.5,
        30.0,
        *expected_metrics,
        "DRIFTED",
    )
    assert tax_row == ("l_tax", 1, 30, 30, 1.0, 1.0, 0.0, 0.0, "STABLE")


def test_baseline_accepts_complete_files_without_range_checks(run):
    header = ",".join(FEATURES)
    other_features_csv = ",1" * 9
    accepted_file = [header, *(f"{n}{other_features_csv}" for n in range(-5, 5))]
    uploads = make_file_lines(
        "upload_id",
        accepted_file,
        [header, f"99{other_features_csv}", f"NA{other_features_csv}"],
        [header],
    )
    log = make_log_rows(*[{"input_features": features(4)}] * 30)
    drift_rows = run(
        "drift_from_saved_baseline", upload_lines=uploads, prediction_log=log
    )
    bin_edges = pytest.approx([-5 + 0.9 * k for k in range(1, 10)])
    psi = pytest.approx(ONE_BIN_PSI)
    assert drift_rows[-2:] == [
        ("row_count", 1, 10, 30, bin_edges, psi, "DRIFTED", "DRIFTED"),
        ("schema_change_count", 1, 10, 30, [], 0.0, "STABLE", "DRIFTED"),
    ]
