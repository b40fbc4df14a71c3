"""Tests that streaming jobs match batch results regardless of input batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from gradewatch.jobs import JOBS
from gradewatch.session import STREAM_BATCH_BYTES, configured
from gradewatch.sources.prediction_log import PredictionLog
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table
from gradewatch.streaming import ingest, ingest_sql, runner, watch, watch_sql
from tests import odd_tables
from tests.comparison import assert_same_rows, run_sql

SOURCES = {
    "stream_log_validation": "log_lines",
    "stream_score_requests": "scoring_requests",
    "stream_deduplicate_log": "prediction_log",
    "stream_experiment_registry": "experiment_records",
    "stream_summary_by_window": "prediction_log",
    "stream_alerts_by_window": "prediction_log",
    "stream_drift": "prediction_log",
    "stream_running_summary": "prediction_log",
}


def _run_and_stop_before_commit(stream, outputs, name, sink, *options) -> None:
    def write_then_fail(batch_df, batch_name) -> None:
        sink(batch_df, batch_name)
        raise RuntimeError("stopped on purpose")

    runner.run_stream(stream, outputs, name, write_then_fail, *options)


@pytest.mark.parametrize("name", SOURCES)
def test_incremental_runs_match_batch_result_after_failure(
    spark, tmp_path, outputs, monkeypatch, name
):
    tables = odd_tables.build_tables()
    source = SOURCES[name]
    rows = tables.pop(source)
    data_dir = odd_tables.write(tmp_path / "in", **tables, **{source: rows[0::3]})
    JOBS[name](spark, data_dir, outputs.path)

    odd_tables.write(data_dir, **{source: rows[1::3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        for module in (ingest, watch):
            patch.setattr(module, "run_stream", _run_and_stop_before_commit)
        JOBS[name](spark, data_dir, outputs.path)

    odd_tables.write(data_dir, **{source: rows[2::3]})
    reference_sql = getattr(
        ingest_sql if name in ingest.__all__ else watch_sql, name.upper()
    )
    assert_same_rows(
        JOBS[name](spark, data_dir, outputs.path), run_sql(reference_sql, data_dir)
    )


def test_backlog_is_fully_ingested_in_multiple_batches(spark, tmp_path, outputs):
    rows = odd_tables.build_tables()["prediction_log"]
    for start in range(3):
        data_dir = odd_tables.write(tmp_path / "in", prediction_log=rows[start::3])
    with configured(spark, {STREAM_BATCH_BYTES: 1}):
        ingest.stream_deduplicate_log(spark, data_dir, outputs.path)
    log = PredictionLog(outputs)
    assert len(log.stored.current_folders()) == 3
    expected_df = read_table(spark, data_dir, "prediction_log").dropDuplicates(
        ["prediction_id"]
    )
    assert_same_rows(log.read().drop("log_date"), expected_df)


def test_stream_with_trigger_interval_waits_for_new_files(
    spark, tmp_path, outputs, rng
):
    data_dir = odd_tables.write(
        tmp_path, prediction_log=[odd_tables.prediction(rng, 0)]
    )
    batch_names = []

    def add_input_then_stop(batch_df, batch_name) -> None:
        batch_names.append(batch_name)
        if len(batch_names) == 2:
            raise RuntimeError("stopped on purpose")
        odd_tables.write(tmp_path, prediction_log=[odd_tables.prediction(rng, 1)])

    stream = runner.read_stream(spark, data_dir, "prediction_log")
    with configured(spark, {runner.STREAM_INTERVAL: "0.1 seconds"}):
        with pytest.raises(StreamingQueryException, match="on purpose"):
            runner.run_stream(stream, outputs, "watch", add_input_then_stop)
    assert batch_names == ["watch-0", "watch-1"]


def test_later_rows_retract_alert(spark, tmp_path, outputs, rng):
    data_dir = odd_tables.write(
        tmp_path, prediction_log=[odd_tables.prediction(rng, 0, success=False)]
    )
    assert watch.stream_alerts_by_window(spark, data_dir, outputs.path).count() == 3
    odd_tables.write(
        tmp_path, prediction_log=[odd_tables.prediction(rng, n) for n in range(1, 30)]
    )
    assert watch.stream_alerts_by_window(spark, data_dir, outputs.path).isEmpty()


def test_drift_reference_stays_fixed_across_runs(spark, tmp_path, outputs, rng):
    tables = odd_tables.build_tables()
    log = tables.pop("prediction_log")
    data_dir = odd_tables.write(tmp_path, **tables, prediction_log=log[:400])
    watch.stream_drift(spark, data_dir, outputs.path)
    odd_tables.write(tmp_path, prediction_log=log[400:])
    expected = run_sql(watch_sql.STREAM_DRIFT, data_dir)
    later_records = [
        odd_tables.make_record(rng, 5000 + n, label="POOR") for n in range(500)
    ]
    odd_tables.write(tmp_path, quality_records=later_records)
    assert_same_rows(watch.stream_drift(spark, data_dir, outputs.path), expected)


def test_stream_from_stored_log_counts_compacted_appends_once(
    spark, odd_dir, tmp_path, outputs, monkeypatch
):
    monkeypatch.setattr("gradewatch.sources.store.MERGED_AT_ONCE", 2)
    records_df = read_table(spark, odd_dir, "prediction_log")
    log = PredictionLog(outputs)
    for append_count in (2, 4):
        log.append(records_df)
        log.append(records_df)
        hourly_df = watch.stream_summary_by_window(
            spark, outputs.path, str(tmp_path / "summary")
        )
        assert (
            sum(row.total_count for row in hourly_df.collect())
            == append_count * records_df.count()
        )
    assert len(log.stored.current_folders()) == 2


def test_late_row_rewrites_only_its_date_partition(spark, tmp_path, outputs, rng):
    rows = [odd_tables.prediction(rng, day * 86_400) for day in range(4)]
    data_dir = odd_tables.write(tmp_path, prediction_log=rows)
    files_before = set(
        watch.stream_summary_by_window(spark, data_dir, outputs.path).inputFiles()
    )
    odd_tables.write(tmp_path, prediction_log=[odd_tables.prediction(rng, 5)])
    files_after = set(
        watch.stream_summary_by_window(spark, data_dir, outputs.path).inputFiles()
    )
    assert (len(files_before & files_after), len(files_after - files_before)) == (3, 1)


def test_streams_do_not_consume_their_own_output(spark, tmp_path):
    data_dir = odd_tables.write(tmp_path, **odd_tables.build_tables())
    for _ in range(2):
        ingest.stream_experiment_registry(spark, data_dir, data_dir)
    assert (
        len(Outputs(spark, data_dir).table("experiment_records").current_folders()) == 1
    )
    with pytest.raises(ValueError, match="a folder apart"):
        ingest.stream_deduplicate_log(spark, data_dir, data_dir)
