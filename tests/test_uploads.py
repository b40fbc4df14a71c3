"""Tests for reporting upload validation errors and importing valid uploads."""

from collections import Counter

from gradewatch.plans import uploads
from gradewatch.plans.preparation import prepare_training_data
from gradewatch.sources.tables import read_table
from tests import odd_tables
from tests.odd_tables import HEADER, LABELS

MIDDLE_FEATURES_CSV = "3,0,0,0,1,1,0,0"


def _make_upload_lines(upload_id: int, *lines: str) -> list[dict]:
    numbered_lines = enumerate([HEADER, *lines])
    return [
        {"upload_id": upload_id, "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]


def _make_valid_upload(upload_id: int, *extra_lines: str) -> list[dict]:
    return _make_upload_lines(
        upload_id,
        *(f"{n + 1},{MIDDLE_FEATURES_CSV},2,{LABELS[n % 3]}" for n in range(30)),
        *extra_lines,
    )


def test_reports_first_violated_rule_for_each_invalid_field(spark, tmp_path, outputs):
    lines = _make_upload_lines(
        1,
        f"12.0,{MIDDLE_FEATURES_CSV},0,GOOD",
        f'0.5,{MIDDLE_FEATURES_CSV},"1,5", GOOD',
        f"NA,{MIDDLE_FEATURES_CSV},-1",
        "1,3,1.01,0,0,1,1,0,0,2,POOR",
    )
    data_dir = odd_tables.write(tmp_path, upload_lines=lines)
    violations = uploads.invalid_upload_rows(spark, data_dir, outputs.path).collect()
    assert sorted(row[1:] for row in violations) == [
        (2, "freshness_delay_hours", "NOT_A_NUMBER", "1,5"),
        (2, "quality_label", "UNKNOWN_LABEL", " GOOD"),
        (2, "row_count", "NOT_WHOLE", "0.5"),
        (3, "freshness_delay_hours", "BELOW_MINIMUM", "-1"),
        (3, "quality_label", "MISSING", None),
        (3, "row_count", "MISSING", "NA"),
        (4, "missing_value_ratio", "ABOVE_MAXIMUM", "1.01"),
    ]
    (report,) = outputs.json("invalid_row_reports").read().collect()
    assert (report.invalid_lines, report.unknown_labels) == ([2, 3, 4], [" GOOD"])


def test_invalid_line_counts_match_validation_report(spark, data_dir):
    invalid_lines = {
        row[:2] for row in uploads.invalid_upload_rows(spark, data_dir).collect()
    }
    reports_df = uploads.validate_dataset_files(spark, data_dir)
    reported_counts = dict(
        reports_df.select("upload_id", "invalid_record_count").collect()
    )
    assert Counter(upload_id for upload_id, _ in invalid_lines) == Counter(
        reported_counts
    )


def test_valid_uploads_are_imported_in_full_exactly_once(spark, tmp_path, outputs, rng):
    record = odd_tables.make_record(rng, 100, dataset_id=7)
    data_dir = odd_tables.write(
        tmp_path,
        quality_records=[record],
        upload_lines=_make_valid_upload(5)
        + _make_valid_upload(6, f"0,{MIDDLE_FEATURES_CSV},2,?"),
    )
    assert uploads.import_valid_uploads(spark, data_dir, outputs.path).count() == 31
    odd_tables.write(tmp_path, upload_lines=_make_valid_upload(2))
    all_records = uploads.import_valid_uploads(spark, data_dir, outputs.path).collect()

    imported_lines = [
        (upload_id, line_no) for upload_id in (5, 2) for line_no in range(1, 31)
    ]
    expected = [
        (record_id, *line)
        for record_id, line in enumerate([(None, None), *imported_lines], start=100)
    ]
    assert sorted(row[:3] for row in all_records) == expected
    rejected_uploads = outputs.json("refused_uploads").read().collect()
    assert rejected_uploads == [(6, ["INVALID_RECORD", "UNKNOWN_LABEL"])]
    assert (
        read_table(spark, outputs.path, "quality_records")
        .filter("dataset_id = 7")
        .count()
        == 1
    )
    assert prepare_training_data(spark, outputs.path).count() == 61
