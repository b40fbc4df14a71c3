"""Tests for block-wise row updates using a side input that each task reads independently."""

import pyarrow as pa
import pytest

from gradewatch.operators.blocks import materialize_chunks, update_blocks


@pytest.fixture
def digits(spark):
    descending_df = spark.range(3, 0, -1).selectExpr(
        "id", "binary(string(id)) AS digit"
    )
    return materialize_chunks(descending_df, "id", "digit")


def _compute_marker_column(
    block: pa.Table, pieces: list[pa.Buffer]
) -> dict[str, pa.Array]:
    return {"mark": pa.repeat(int(b"".join(pieces)), len(block))}


def _compute_block_size_column(
    block: pa.Table, _pieces: list[pa.Buffer]
) -> dict[str, pa.Array]:
    return {"size": pa.repeat(len(block), len(block))}


@pytest.mark.parametrize("row_count", [0, 3])
def test_update_blocks_preserves_schema_and_passthrough_columns(
    spark, digits, row_count
):
    input_df = spark.range(row_count, numPartitions=5).selectExpr(
        "id",
        "-id AS id",
        "if(id > 0, string(id), NULL) AS `a.b`",
        "timestamp_micros(id) AS at",
        "map('k', array(named_struct('n', id / 3, 'd', 1.50BD))) AS nested",
        "NULL AS nothing",
        "0L AS mark",
    )
    result_df = update_blocks(input_df, digits, _compute_marker_column)
    assert result_df.dtypes == input_df.dtypes
    assert list(map(tuple, result_df.collect())) == [
        (*row[:-1], 123) for row in input_df.collect()
    ]


def test_large_partition_is_split_into_blocks_without_shuffle(spark, digits, capsys):
    input_df = spark.range(3_000_000, numPartitions=1).selectExpr("id", "0L AS size")
    result_df = update_blocks(input_df, digits, _compute_block_size_column)
    row_count, id_sum, max_block_size = result_df.selectExpr(
        "count(*)", "sum(id)", "max(size)"
    ).first()
    assert (row_count, id_sum) == (3_000_000, sum(range(3_000_000)))
    assert max_block_size < 1_100_000
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
