"""Tests for the physical plan optimizations that the most expensive queries rely on."""

import re

import pytest

from gradewatch.jobs import JOBS

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def _explain_query(
    spark, capsys, job_name: str, data_dir: str, mode: str = "formatted"
) -> str:
    JOBS[job_name](spark, data_dir).explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "check_labels",
        "compare_run_pairs",
        "drift_bin_counts",
        "failure_reasons",
        "log_line_violations",
        "stale_model_predictions",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, capsys, small_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", _explain_query(spark, capsys, name, small_dir)
    )


def test_monitoring_summary_prunes_unused_columns(spark, capsys, small_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        _explain_query(spark, capsys, "monitoring_summary", small_dir),
    )
    assert not re.search("input_features|error_message|prediction_id", read_schema)


def test_filters_are_pushed_down_to_scan(spark, capsys, small_dir):
    assert "EqualTo(success,true)" in _explain_query(
        spark, capsys, "production_features", small_dir
    )
    assert "EqualTo(split_name,validation)" in _explain_query(
        spark, capsys, "compare_run_pairs", small_dir
    )


@pytest.mark.parametrize("name", ["latest_prediction_per_dataset"])
def test_window_group_limit_is_applied_before_shuffle(spark, capsys, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        _explain_query(spark, capsys, name, small_dir, "simple"),
    )


def test_profile_table_scans_source_twice(spark, capsys, small_dir):
    plan = _explain_query(spark, capsys, "profile_table", small_dir)
    assert len(re.findall(r"Location: .*lineitem", plan)) == 2
