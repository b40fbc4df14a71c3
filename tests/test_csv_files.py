"""Tests for validating and importing CSV files from disk."""

import json
from pathlib import Path

import pytest

from gradewatch.plans.preparation import prepare_training_data
from gradewatch.plans.uploads import (
    import_csv_files,
    validate_csv_files,
    validate_dataset_files,
)
from gradewatch.session import configured
from gradewatch.sources.tables import read_lines
from tests.odd_tables import HEADER, LABELS, make_features


@pytest.fixture
def rows(rng) -> list[str]:
    labels = LABELS * 20
    return [
        ",".join(map(str, [*make_features(rng, label).values(), label]))
        for label in labels
    ]


def test_validation_reports_expected_issue_codes(spark, tmp_path, outputs, rows):
    def drop_first_field(line: str) -> str:
        return line.split(",", 1)[1]

    files = {
        "clean": [HEADER, *rows],
        "a + b [100%] é": [HEADER, *rows],
        "extra_column": [f"{HEADER},notes", *[f"{row},x" for row in rows]],
        "repeated_row": [HEADER, *rows, rows[0]],
        "no_first_column": list(map(drop_first_field, [HEADER, *rows])),
        "missing_cell": [HEADER, *rows, "," + drop_first_field(rows[0])],
        "out_of_range": [HEADER, *rows, "0," + drop_first_field(rows[0])],
        "unknown_label": [HEADER, *rows, rows[0].replace("GOOD", "FINE")],
        "no_poor": [HEADER, *[row for row in rows if "POOR" not in row]],
        "short": [HEADER, *rows[:29]],
        "empty": [],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(
            "\r\n".join(lines), encoding="utf-8"
        )
    paths = [str(tmp_path / "in"), str(tmp_path / "absent.csv")]
    assert validate_csv_files(spark, paths, outputs.path).count() == len(files) + 1

    lines = outputs.json("validation_reports").read_lines().collect()
    reports = {
        Path(doc["upload_id"]).stem: doc
        for doc in (json.loads(row[0]) for row in lines)
    }
    actual = {
        name: (doc["valid"], {i["code"] for i in doc["issues"]})
        for name, doc in reports.items()
    }
    assert actual == {
        "clean": (True, set()),
        "a + b [100%] é": (True, set()),
        "extra_column": (True, {"UNEXPECTED_COLUMN"}),
        "repeated_row": (True, {"DUPLICATE_ROWS"}),
        "no_first_column": (False, {"MISSING_COLUMN"}),
        "missing_cell": (False, {"MISSING_VALUES", "INVALID_RECORD"}),
        "out_of_range": (False, {"INVALID_RECORD"}),
        "unknown_label": (False, {"UNKNOWN_LABEL", "INVALID_RECORD"}),
        "no_poor": (False, {"MISSING_CLASS"}),
        "short": (False, {"INSUFFICIENT_ROWS"}),
        "empty": (False, {"EMPTY_DATASET", "INSUFFICIENT_ROWS", "MISSING_COLUMN"}),
        "absent": (False, {"FILE_NOT_FOUND"}),
    }
    assert reports["clean"]["class_distribution"] == dict.fromkeys(LABELS, 20)
    assert reports["absent"]["row_count"] == 0
    assert outputs.json("unknown_labels").read().first()[1:] == ("FINE", 1)


def test_missing_uploads_table_is_reported(spark, tmp_path, outputs):
    (report,) = validate_dataset_files(
        spark, str(tmp_path / "absent"), outputs.path
    ).collect()
    assert report == (None, False, *[0] * 10)
    (issue,) = outputs.json("validation_reports").read().first().issues
    assert issue.code == "FILE_NOT_FOUND"
    assert issue.subject.endswith("absent/upload_lines.parquet")


def test_line_numbers_are_preserved_across_input_partitions(
    spark, tmp_path, as_if_huge
):
    (tmp_path / "long.txt").write_text("\n".join(map(str, range(1, 3001))))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = read_lines(spark, [str(tmp_path / "long.txt")], "file").collect()
    assert len(lines) == 3000
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_imported_file_can_be_prepared_for_training(spark, tmp_path, outputs, rows):
    (tmp_path / "data.csv").write_text("\n".join([HEADER, *rows]))
    records_df = import_csv_files(spark, [str(tmp_path / "data.csv")], outputs.path)
    assert sorted(row.record_id for row in records_df.collect()) == list(range(1, 61))
    splits_df = prepare_training_data(spark, outputs.path, outputs.path)
    split_sizes = dict(splits_df.groupBy("split_name").count().collect())
    assert split_sizes == {"train": 42, "validation": 9, "test": 9}
    with pytest.raises(FileNotFoundError):
        import_csv_files(spark, [str(tmp_path / "absent.csv")])
