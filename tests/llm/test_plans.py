"""Tests for the physical plans of the corpus queries."""

import re

import pytest

from gradewatch.llm import queries
from gradewatch.session import TASK_ROWS, configured

JVM_ONLY_QUERIES = [
    queries.mix_sources,
    queries.license_report,
    queries.secret_report,
    queries.shared_lines,
]


def _explain_query(spark, capsys, query, data_dir: str) -> str:
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    result_df = query(spark, data_dir)
    with configured(spark, settings):
        result_df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys, small_dir, query):
    plan = _explain_query(spark, capsys, query, small_dir)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow|from_json", plan)


def test_exact_dedup_plan_has_single_file_scan(spark, capsys, small_dir):
    assert (
        _explain_query(spark, capsys, queries.exact_copies, small_dir).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "task_rows, join", [(1000, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_duplicate_hashes_exceed_task_limit(
    spark, capsys, sample_dir, task_rows, join
):
    with configured(spark, {TASK_ROWS: task_rows}):
        plan = _explain_query(spark, capsys, queries.exact_copies, sample_dir)
    assert set(re.findall(r"(\w+Join) .* Left(?:Anti|Semi)", plan)) == {join}
