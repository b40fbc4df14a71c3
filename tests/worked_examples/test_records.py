"""Tests for labelled records, CSV files and daily loads. The invalid values are synthetic."""

from datetime import date, datetime

from tests.odd_tables import HEADER, INF, LABELS, NAN
from tests.worked_examples.rows import make_file_lines, records


def test_reports_each_rule_violation_per_record(run):
    rows = records(
        {"outlier_ratio": 0, "freshness_delay_hours": INF},
        {"row_count": 0, "quality_label": ""},
        {"outlier_ratio": INF, "missing_value_ratio": NAN, "quality_label": None},
    )
    assert run("invalid_quality_records", quality_records=rows) == [
        (1, "quality_label", "UNKNOWN_LABEL", None, "", 2),
        (1, "row_count", "BELOW_MINIMUM", 0.0, None, 2),
        (2, "missing_value_ratio", "MISSING", None, None, 3),
        (2, "outlier_ratio", "ABOVE_MAXIMUM", INF, None, 3),
        (2, "quality_label", "MISSING", None, None, 3),
    ]


def test_duplicate_detection_distinguishes_null_nan_and_zero(run):
    values = (None, NAN, 0.0, -0.0, NAN, None, None)
    rows = records(
        *({"outlier_ratio": value, "dataset_id": n} for n, value in enumerate(values))
    )
    duplicates = run("duplicate_quality_records", quality_records=rows)
    assert duplicates == [(3, 2, 2), (4, 1, 2), (5, 0, 3), (6, 0, 3)]


def test_label_counts_are_case_sensitive_and_include_missing_classes(run):
    rows = records(
        *({"quality_label": label} for label in ("GOOD", "GOOD", "POOR", "good", None))
    )
    assert run("check_labels", quality_records=rows) == [
        ("ACCEPTABLE", 0, 0.0, "MISSING_CLASS"),
        ("GOOD", 2, 0.5, None),
        ("POOR", 1, 0.25, None),
        ("good", 1, 0.25, "UNKNOWN_LABEL"),
    ]


def test_validation_allows_duplicates_and_reports_other_errors(run):
    valid_rows = [{"dataset_id": 1, "quality_label": label} for label in LABELS * 10]
    rows = records(
        *valid_rows, {"outlier_ratio": NAN, "row_count": None, "quality_label": ""}
    )
    codes = ["INVALID_RECORD", "MISSING_VALUES", "UNKNOWN_LABEL"]
    assert run("validate_records_by_dataset", quality_records=rows) == [
        (1, 30, 0, 27, 0, [], True),
        (
            None,
            1,
            2,
            0,
            1,
            sorted([*codes, "INSUFFICIENT_ROWS", "MISSING_CLASS"]),
            False,
        ),
    ]
    overall_report = run("validate_quality_records", quality_records=rows)
    assert overall_report == [(31, 2, 27, 1, 1, 10, 10, 10, codes, False)]


def test_only_train_split_requires_two_distinct_labels(run):
    rows = records({"record_id": 13}, {"record_id": -6, "outlier_ratio": INF})
    result = run("check_training_inputs", quality_records=rows)
    assert len(result) == 33
    assert [row for row in result if row[1] in ("outlier_ratio", "quality_label")] == [
        ("test", "outlier_ratio", 0, 0, 0, None, False),
        ("test", "quality_label", 0, 0, 0, 0, False),
        ("train", "outlier_ratio", 1, 0, 0, None, True),
        ("train", "quality_label", 1, 0, 0, 1, False),
        ("validation", "outlier_ratio", 1, 0, 1, None, False),
        ("validation", "quality_label", 1, 0, 0, 1, True),
    ]


def test_classes_in_train_split_have_equal_total_weight(run):
    poor = {"quality_label": "POOR"}
    rows = records({}, {}, poor, poor | {"row_count": 0}, poor | {"record_id": 14})
    weights = run("balanced_class_weights", quality_records=rows)
    assert weights == [(0, "GOOD", 2, 0.75), (1, "GOOD", 2, 0.75), (2, "POOR", 1, 1.5)]


def test_split_allocates_remainder_to_higher_quality_label(run):
    rows = records(*({"quality_label": label} for label in LABELS * 10))
    counts = {row[:2]: row[2] for row in run("summarize_splits", quality_records=rows)}
    split_counts = [
        [counts[split, label] for label in LABELS]
        for split in ("test", "validation", "train")
    ]
    assert split_counts == [[2, 1, 1], [1, 2, 1], [7, 7, 8]]


def test_csv_with_renamed_column_is_parsed_validated_and_profiled(run):
    middle_fields = "0,0,0,1,1,0,0"
    lines = [f'"1.5",3,{middle_fields},4%,GOOD', "", f"1.5,3,{middle_fields},4%,GOOD"]
    lines.append(f" 1e1 ,NA,{middle_fields},2,good")
    upload = make_file_lines(
        "upload_id", [HEADER.replace("column_count", "columns"), *lines]
    )
    assert run("read_quality_csv", upload_lines=upload) == [
        (0, 1, 1.5, None, 0, 0, 0, 1, 1, 0, 0, None, "GOOD", 1),
        (0, 3, 1.5, None, 0, 0, 0, 1, 1, 0, 0, None, "GOOD", 1),
        (0, 4, 10, None, 0, 0, 0, 1, 1, 0, 0, 2, "good", 0),
    ]
    assert [row[1:] for row in run("dataset_file_issues", upload_lines=upload)] == [
        ("DUPLICATE_ROWS", "", "WARNING", 1),
        ("INSUFFICIENT_ROWS", "", "ERROR", 1),
        ("MISSING_CLASS", "ACCEPTABLE", "ERROR", 1),
        ("MISSING_CLASS", "POOR", "ERROR", 1),
        ("MISSING_COLUMN", "column_count", "ERROR", 1),
        ("MISSING_VALUES", "", "ERROR", 1),
        ("UNEXPECTED_COLUMN", "columns", "WARNING", 1),
        ("UNKNOWN_LABEL", "good", "ERROR", 1),
    ]
    profile = run("profile_uploaded_files", upload_lines=upload)
    assert profile == [(0, 3, 11, 1 / 33, 1 / 3, 4 / 27, 2)]


def test_daily_loads_are_profiled_independently(run):
    defaults = {"ts": datetime(2024, 3, 9, 22, 30), "event_type": "view"}
    rows = [(1, 1, 1.0, "{}")] * 2 + [
        (2, 9, 2.0, "[]"),
        (3, None, 3.0, None),
        (3, 1, 6.1, "{}"),
    ]
    events = [
        defaults | dict(zip(("event_id", "user_id", "value", "props"), row))
        for row in rows
    ]
    tables = {"events": [*events, {"event_id": 1}], "customer": [{"c_custkey": 1}]}
    assert run("profile_events_by_day", **tables) == [
        (None, 1, 5 / 6, 0.0, 0.0, 1.0, 1.0, 0.0, None),
        (date(2024, 3, 9), 5, 2 / 30, 0.2, 0.25, 0.6, 0.75, 0.2, 1.5),
    ]
