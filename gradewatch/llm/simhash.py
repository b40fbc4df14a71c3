"""Near-duplicate detection with SimHash fingerprints and a grid of per-segment bit counts.

Each fingerprint is split into segments, whose popcounts are the coordinates of its grid cell.
Flipping a bit moves it one step, so the Manhattan distance between cells is a lower bound on the
Hamming distance. A range join on the grid generates candidate pairs, which are then verified.

Fingerprints are deduplicated before the join, so a group of duplicates costs the same as one
document. Fingerprints that provably have no neighbour are excluded from the join.
"""

import math
from itertools import batched, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewatch.llm.columns import identity, unique_column_name
from gradewatch.llm.components import connected_components
from gradewatch.llm.tables import deduplicate_by_key, shuffle_partitions
from gradewatch.operators.joins import lookup_join
from gradewatch.session import materialize, ship_package

# With 32 two-bit segments, about one unrelated pair in 10 ** 11 is within two steps. Wider
# segments need fewer probes but produce far more candidates.
SEGMENT_BITS = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535

# A mask costs one row per fingerprint, and a grid step about fifty. Masks are added until at most
# this fraction of unrelated fingerprints remains, capped at the count where they stop saving work.
_CHANCE_SHARE, _MOST_MASKS = 0.05, 30


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), dtype=np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles. Words are
    split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is counted. A
    text with too few words forms one shingle. A null text, or one with no words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, dtype=">i8").astype(np.int64))

    ship_package(SparkSession.active())
    return simhash(text.cast("binary"))


def _build_blocking_masks(n_rows: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two close fingerprints are equal under at least one.

    The bits are split into blocks, and each mask clears ``max_distance`` of them. A larger
    ``n_rows`` uses smaller blocks to keep random collisions rare. Returns an empty list if too many
    masks would be needed.
    """
    for n_blocks in range(max_distance + 1, 65):
        n_kept = n_blocks - max_distance
        n_masks = math.comb(n_blocks, n_kept)
        if n_masks <= _MOST_MASKS and n_masks * n_rows <= _CHANCE_SHARE * 2 ** (
            64 * n_kept / n_blocks
        ):
            boundaries = [1 << (64 * i // n_blocks) for i in range(n_blocks + 1)]
            blocks = [high - low for low, high in pairwise(boundaries)]
            masks = map(sum, combinations(blocks, n_kept))
            return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]
    return []


def _drop_isolated_fingerprints(
    df: DataFrame, masks: list[int], n_partitions: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` once per mask under which it collides with another.

    Collisions are counted rather than self-joined, so the cost of a hot key is linear in its rows.
    """
    masked = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    keyed = df.withColumn("masked", F.explode(masked)).repartition(
        n_partitions, "masked"
    )
    with_counts = keyed.withColumn(
        "alike", F.count("*").over(Window.partitionBy("masked"))
    )
    return with_counts.filter("alike > 1").select("fingerprint")


def _expand_to_neighbour_cells(
    df: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Pair each ``fingerprint`` with every ``cell`` within ``radius`` steps of its own cell.

    A cell is encoded as a single integer whose digits are the segment popcounts.
    """
    base = segment_bits + 1
    mask = (1 << segment_bits) - 1
    strides = [base**segment for segment in range(64 // segment_bits)]
    cell_expr = " + ".join(
        f"bit_count(shiftright(fingerprint, {segment * segment_bits}) & {mask}) * {stride}L"
        for segment, stride in enumerate(strides)
    )
    steps = ", ".join(
        ["0L", *(f"{sign * stride}L" for stride in strides for sign in (1, -1))]
    )
    in_bounds = f"step = 0 OR cell DIV abs(step) % {base} + sign(step) BETWEEN 0 AND {segment_bits}"
    cells = df.selectExpr("fingerprint", f"{cell_expr} AS cell")
    for iteration in range(radius):
        moves = cells.selectExpr("*", f"explode(array({steps})) AS step").filter(
            in_bounds
        )
        cells = moves.selectExpr("fingerprint", "cell + step AS cell")
        if iteration:
            cells = cells.distinct()
    return cells


def find_close_pairs(
    df: DataFrame, max_distance: int, segment_bits: int = SEGMENT_BITS
) -> DataFrame:
    """Find all ``fingerprint`` pairs ``a`` < ``b`` within Hamming distance ``max_distance``.

    Two cells are within ``max_distance`` steps if and only if their half-radius neighbourhoods
    overlap, so each side probes only half the distance. A pair is emitted once per shared cell.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16):
        raise ValueError(
            "max_distance must not be negative, and segment_bits be 2, 4, 8 or 16"
        )
    n_partitions = shuffle_partitions(df.sparkSession)
    masks = _build_blocking_masks(df.count(), max_distance)
    df = df.select("fingerprint").distinct()
    if masks:
        df = _drop_isolated_fingerprints(df, masks, n_partitions).distinct()
    # Each fingerprint explodes into many probes, so use more partitions than input size suggests.
    df = df.repartition(n_partitions)
    left = _expand_to_neighbour_cells(df, (max_distance + 1) // 2, segment_bits).toDF(
        "a", "cell"
    )
    right = _expand_to_neighbour_cells(df, max_distance // 2, segment_bits).toDF(
        "b", "cell"
    )
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns each row's ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``kept`` (whether it is that canonical document) and ``document`` key. Texts with no words form
    one group, and duplicate rows get the same result. A null id is canonical only if every id in
    the group is null. Long texts are not truncated, other columns are ignored, and empty input
    gives an empty result.
    """
    signature = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(identity().alias("document"), signature))
    roots = connected_components(
        find_close_pairs(fingerprints, max_distance, segment_bits)
    )
    with_root = lookup_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    nulls_last = F.struct(F.col("document.doc_id").isNull(), "document")
    canonical_docs = materialize(
        with_root.groupBy("root")
        .agg(F.min(nulls_last)["document"].alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_key = F.coalesce("leader", "document")
    return lookup_join(
        with_root, canonical_docs, ["root"], "left", frequency="size"
    ).select(
        "document.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("document")).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep one unmodified row per ``group_near_duplicates`` group, choosing the smallest id."""
    key_col = unique_column_name(docs, "document")
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.filter("kept").select(F.col("document").alias(key_col)).distinct()
    )
    deduped = deduplicate_by_key(docs.withColumn(key_col, identity()), key_col)
    return deduped.join(canonical_keys, key_col, "left_semi").drop(key_col)
