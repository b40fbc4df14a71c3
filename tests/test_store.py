"""Tests for stored tables and default job output directories."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gradewatch.session import get_shared_dir, create_small_df
from gradewatch.sources import files, store
from gradewatch.sources.commits import CommitLog
from gradewatch.sources.store import Outputs, StoredTable
from gradewatch.sources.tables import has_table, read_table
from tests.comparison import assert_same_rows


def _ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_read_returns_last_replace_and_subsequent_appends(spark, outputs):
    table = outputs.table("t")
    table.append(spark.range(2)).replace(spark.range(5, 7)).append(spark.range(7, 8))
    assert _ids(table) == [5, 6, 7]
    assert len(table.current_folders()) == 2


def test_named_batch_append_is_idempotent(spark, outputs):
    table = outputs.table("t")
    table.append(spark.range(2), "a-1").append(spark.range(2), "a-1").append(
        spark.range(1), "a-11"
    )
    assert _ids(table) == [0, 0, 1]
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_write_preserves_existing_data(spark, outputs):
    table = outputs.table("t").replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert _ids(table) == [0, 1]
    assert _ids(table.replace(spark.range(1), "second")) == [0]


def test_reader_keeps_snapshot_after_replace(spark, outputs):
    snapshot_df = outputs.table("t").replace(spark.range(3)).read()
    outputs.table("t").replace(spark.range(1))
    assert snapshot_df.count() == 3


def test_upsert_replaces_by_key_including_null_keys(spark, outputs):
    def make_df(*pairs):
        return create_small_df(
            spark, [dict(zip("kv", pair)) for pair in pairs], "k int, v int"
        )

    table = outputs.table("t").upsert(make_df((1, 1), (None, 1), (2, 1)), ["k"])
    table.upsert(make_df((None, 2), (3, 2)), ["k"]).upsert(
        make_df(), ["k"], replacing=make_df((1, 0))
    )
    assert dict(table.read().collect()) == {None: 2, 2: 1, 3: 2}


@pytest.mark.parametrize("kind", ["table", "json", "csv"])
def test_round_trip_preserves_values(spark, outputs, kind):
    timestamp = datetime(2025, 3, 9, 5, 30, 0, 123456, UTC)
    texts = [' a,"b"\nc ', "é😀", None]
    rows = [{"text": text, "x": 0.1 + 0.2, "when": timestamp} for text in texts]
    df = create_small_df(spark, rows, "text string, x double, when timestamp")
    assert_same_rows(getattr(outputs, kind)("t").replace(df).read(), df)


def test_empty_partitioned_table_preserves_schema(spark, outputs):
    empty_df = spark.range(0).selectExpr("current_date() AS day", "id")
    assert (
        outputs.table("t", ["day"]).replace(empty_df).read().dtypes == empty_df.dtypes
    )


def test_directory_name_is_not_treated_as_glob(spark, tmp_path):
    table = Outputs(spark, str(tmp_path / "run [1] é")).table("t")
    assert _ids(table.append(spark.range(1))) == [0]


def test_stored_table_is_readable_as_job_input(spark, outputs):
    outputs.json("t").replace(spark.range(2))
    assert read_table(spark, outputs.path, "t").count() == 2
    assert not has_table(spark, outputs.path, "other")
    with pytest.raises(FileNotFoundError):
        read_table(spark, outputs.path, "other")


def test_read_table_unions_source_table_with_appends(spark, outputs):
    spark.range(2).write.parquet(f"{outputs.path}/t.parquet")
    outputs.table("t").append(spark.range(2, 3))
    assert sorted(row.id for row in read_table(spark, outputs.path, "t").collect()) == [
        0,
        1,
        2,
    ]


def test_compaction_preserves_columns_of_appends_with_different_schemas(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 3)
    table = outputs.table("t")
    for batch_id in [*range(8), 0]:
        batch_df = spark.range(batch_id, batch_id + 1).selectExpr(
            "id", f"id AS c{batch_id % 2}"
        )
        assert len(table.append(batch_df, f"batch-{batch_id}").current_folders()) <= 3
    actual = sorted(table.read().select("id", "c0", "c1").collect())
    assert actual == [(n, None, n) if n % 2 else (n, n, None) for n in range(8)]


def test_upsert_rewrites_only_affected_partitions(spark, outputs):
    def make_df(value: int, *keys: int):
        df = create_small_df(
            spark, [{"k": key, "v": value} for key in keys], "k int, v int"
        )
        return df.selectExpr("*", "date_from_unix_date(int(k div 10)) AS day")

    table = outputs.table("t", ["day"]).upsert(make_df(1, 1, 2, 11, 21, None), ["k"])
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(2, 2, None), ["k"], replacing=make_df(0, 2, 21, None))
    assert dict(table.read().select("k", "v").collect()) == {1: 1, 2: 2, 11: 1, None: 2}
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "day=1970-01-02" in unchanged_file


def test_finds_latest_commit_without_listing_files(spark, outputs, monkeypatch):
    log = CommitLog(spark, outputs.path)
    for batch_id in range(70):
        log.commit({"number": batch_id}, f"batch-{batch_id}")
    assert log.has_batch("batch-0") and not log.has_batch("batch-70")
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(files, "matching")
    assert log.state() == {"number": 69}
    assert len(exists_calls) < 16


def test_interrupted_commit_leaves_batch_uncommitted(spark, outputs, monkeypatch):
    log = CommitLog(spark, outputs.path)
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_text", lambda *_: None)
        log.commit({}, "stopped")
    log.commit({}, "other")
    assert not log.has_batch("stopped")


def test_outputs_default_to_unique_directories_in_shared_storage(spark):
    first_path = Outputs(spark).path
    second_path = Outputs(spark).path
    assert first_path != second_path
    assert str(Path(first_path).parent) == spark.conf.get("spark.checkpoint.dir")


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
