"""Pack tokenized documents into fixed-length sequences using best-two-fit bin packing.

``tokenize_and_split`` splits documents into pieces that fit in a sequence, ``pack_pieces`` assigns
each a sequence and offset, and ``assemble_sequences`` concatenates their token IDs. The packing
tasks receive only the piece lengths, not the tokens.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.columns import sanitize_utf8, unique_column_name
from gradewatch.llm.tables import written
from gradewatch.llm.tokenizer import ID_TYPE, Tokenizer
from gradewatch.operators.ordering import with_row_number
from gradewatch.session import ship_package

SHARD_PIECES = 50_000

# Rows with token IDs are large, so tasks emit them in batches of about this size.
_BATCH_ROWS = 256
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}


class _UnpackedItems:
    """Items not yet assigned to a bin, grouped by length, with bitsets of the available lengths."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self._capacity = capacity
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self._present = sum(1 << length for length in self._items)
        self._mirrored = sum(1 << (capacity - length) for length in self._items)

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return max((self._present & ((2 << max_length) - 1)).bit_length() - 1, 0)

    def tightest_pair(
        self, lower_bound: int, upper_bound: int
    ) -> tuple[int, int] | None:
        """Return the two item lengths with the largest sum in ``(lower_bound, upper_bound]``, if any.

        Ties go to the most balanced pair, which saves short items for filling later gaps.
        """
        for total in range(upper_bound, lower_bound, -1):
            pair_mask = self._present & (self._mirrored >> (self._capacity - total))
            half = total // 2
            if 2 * half == total and len(self._items[half]) < 2:
                half -= 1
            if shorter_mask := pair_mask & ((2 << half) - 1):
                length = shorter_mask.bit_length() - 1
                return total - length, length
        return None

    def take(self, length: int) -> int:
        """Remove and return an item of this length."""
        item = self._items[length].pop()
        if not self._items[length]:
            self._flip(length)
        return item

    def put_back(self, item: int, length: int) -> None:
        """Undo ``take``."""
        if not self._items[length]:
            self._flip(length)
        self._items[length].append(item)

    def _flip(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indexes into ``lengths``. Equal lengths are packed in input order.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped
    for two unpacked items if they fill the bin more tightly. A bin's only item is never swapped
    out, since it would just open the next bin.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be from 1 to {capacity}")
    unpacked = _UnpackedItems(lengths, capacity)
    while unpacked.longest(capacity):
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if len(items) > 1 and (
            pair := unpacked.tightest_pair(shortest, shortest + free_space)
        ):
            replaced = items.pop()
            items.extend(map(unpacked.take, pair))
            unpacked.put_back(replaced, shortest)
        yield items


def _compress(ids: np.ndarray) -> bytes:
    """Byte-shuffle and deflate token IDs. Shuffling groups the high-order bytes, which are mostly 0."""
    return zlib.compress(ids.view(np.uint8).reshape(-1, ids.itemsize).T.tobytes(), 1)


def _decompress(compressed: bytes) -> bytes:
    shuffled_bytes = np.frombuffer(zlib.decompress(compressed), np.uint8)
    return shuffled_bytes.reshape(np.dtype(ID_TYPE).itemsize, -1).T.tobytes()


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    eos_id: int,
    compressed: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split only documents longer than ``capacity``.

    Each piece has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length``
    and ``ids`` (little-endian uint32 token IDs). The first piece holds the remainder and all others
    are full. Empty or null text yields just ``eos_id``. Duplicate rows and null document IDs are
    processed normally, other columns are ignored, and empty input produces no pieces.

    With ``compressed``, IDs take about a third of the space; ``assemble_sequences`` decompresses them.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    serialize = _compress if compressed else np.ndarray.tobytes

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([eos_id], dtype=ID_TYPE)
        for batch in batches:
            pieces = []
            encoded = tokenizer.encode_each(batch["text"])
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = np.concatenate([text_ids, eos], dtype=ID_TYPE)
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece_idx, stop in enumerate(stops):
                    start = max(stop - capacity, 0)
                    pieces.append(
                        (
                            doc_id,
                            piece_idx,
                            start,
                            stop - start,
                            serialize(ids[start:stop]),
                        )
                    )
                if len(pieces) >= _BATCH_ROWS:
                    yield pa.record_batch(list(zip(*pieces)), pa.schema(_PIECE_FIELDS))
                    pieces = []
            if pieces:
                yield pa.record_batch(list(zip(*pieces)), pa.schema(_PIECE_FIELDS))

    return docs.select("doc_id", sanitize_utf8(F.col("text")).alias("text")).mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, each a representative
    sample of the lengths, and each shard is packed independently. Offsets are contiguous from 0.
    Duplicate rows each get their own position and are spread across all shards. Length ties are
    broken by the same hash. Other columns are passed through, and empty input produces empty output.
    """
    ship_package(pieces.sparkSession)
    row_id_col = unique_column_name(pieces, "serial")
    stored_pieces = written(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    num_shards = max(math.ceil(stored_pieces.count() / shard_pieces), 1)
    lengths = stored_pieces.select(
        F.col(row_id_col).alias("serial"), "doc_id", "piece", "length"
    )
    numbered = with_row_number(
        lengths, ["length", "serial"], by=["doc_id", "piece"], name="copy"
    )
    piece_hash = F.xxhash64("doc_id", "piece", "copy")
    sharded = numbered.select("serial", "length", piece_hash.alias("lot"))
    sharded = sharded.withColumn("shard", F.pmod("lot", num_shards))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        sizes = shard["length"].to_pylist()
        bin_ids, offsets = np.zeros((2, len(sizes)), dtype=np.int64)
        for bin_id, items in enumerate(best_two_fit(sizes, capacity)):
            offset = 0
            for item in items:
                bin_ids[item], offsets[item] = bin_id, offset
                offset += sizes[item]
        sequence_ids = bin_ids * num_shards + key[0].as_py()
        return pa.table(
            {
                row_id_col: shard["serial"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    )
    return (
        stored_pieces.drop("sequence_id", "offset")
        .join(assignments, row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed_pieces: DataFrame, compressed: bool = False) -> DataFrame:
    """Return one row per sequence: ``length``, ``ids``, and its pieces' ``doc_ids`` and ``offsets``.

    ``compressed`` must match the value passed to ``tokenize_and_split``. Output token IDs are
    always uncompressed.
    """
    to_raw_bytes = _decompress if compressed else bytes

    def concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS)
                ids = [
                    b"".join(map(to_raw_bytes, pieces))
                    for pieces in rows["ids"].to_pylist()
                ]
                yield rows.set_column(
                    rows.schema.get_field_index("ids"), "ids", pa.array(ids)
                )

    ship_package(packed_pieces.sparkSession)
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    schema = (
        "sequence_id bigint, length bigint, ids binary, "
        "doc_ids array<bigint>, offsets array<bigint>"
    )
    return sequences.select(
        "sequence_id",
        "length",
        "parts.ids",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    ).mapInArrow(concat_pieces, schema)
