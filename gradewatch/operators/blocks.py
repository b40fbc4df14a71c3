"""Make a multi-megabyte value available to all rows without loading it on the driver.

A broadcast always passes through the driver. Instead, each partition's rows are serialized into a
few blocks and joined to the materialized chunks of the value, which each task reads directly.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.session import materialize

type Update = Callable[[pa.Table, list[pa.Buffer]], Mapping[str, pa.Array]]

# Large enough to amortize the cost of passing the chunks to each block.
_BLOCK_BYTES = 16 << 20


def materialize_chunks(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Materialize a binary column of bounded size as a single partition of numbered chunks."""
    sorted_df = df.repartition(1).sortWithinPartitions(order_col)
    indexed_df = sorted_df.select(F.monotonically_increasing_id(), value_col)
    return materialize(indexed_df.toDF("piece_no", "piece"))


def update_blocks(df: DataFrame, chunks: DataFrame, update_fn: Update) -> DataFrame:
    """Replace the columns that ``update_fn`` returns for each block, without shuffling rows.

    ``update_fn`` receives a block and all chunks from ``materialize_chunks``, in order. At least one
    chunk is required.
    """
    column_names = df.columns
    chunk_count = chunks.count()
    positional_names = [f"_{index}" for index in range(len(column_names))]

    def apply_update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        for block_pairs in batched(pairs, chunk_count):
            (serialized_block, *_), chunk_ids, payloads = zip(*block_pairs)
            if [chunk_id.as_py() for chunk_id in chunk_ids] != list(range(chunk_count)):
                raise RuntimeError("a block did not meet its pieces in order")
            block = pa.ipc.open_stream(serialized_block.as_buffer()).read_all()
            buffers = [payload.as_buffer() for payload in payloads]
            for name, column in update_fn(
                block.rename_columns(column_names), buffers
            ).items():
                index = column_names.index(name)
                block = block.set_column(index, positional_names[index], column)
            yield from block.to_batches()

    positional_df = df.toDF(*positional_names)
    blocks = positional_df.mapInArrow(_iter_blocks, "block binary")
    joined_df = blocks.crossJoin(chunks.hint("shuffle_replicate_nl"))
    deduplicated_blocks = joined_df.selectExpr(
        "if(piece_no = 0, block, NULL) AS block", *chunks.columns
    )
    return deduplicated_blocks.mapInArrow(
        apply_update, positional_df.schema.toNullable()
    ).toDF(*column_names)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield _serialize_block(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield _serialize_block(buffered_batches)


def _serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as writer:
        writer.write_table(pa.Table.from_batches(batches).combine_chunks())
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})
