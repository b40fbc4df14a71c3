"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute-force results."""

import itertools

import pytest
import xxhash

from gradewatch.llm import queries
from gradewatch.llm.components import connected_components
from gradewatch.llm.simhash import _build_blocking_masks, find_close_pairs
from gradewatch.session import create_small_df
from tests.work import counted_rows


def _reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    binary_hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = [
        str(int(2 * column.count("1") > len(column))) for column in zip(*binary_hashes)
    ]
    return int("".join(bits) or "0", 2)


def _reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_simhash_groups(rows: list[dict]) -> list[tuple[int, str, int]]:
    """Return each document's ID, fingerprint and component's minimum ID by comparing all pairs."""
    fingerprints = {row["doc_id"]: _reference_fingerprint(row["text"]) for row in rows}
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = _reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 4), (3, 8)]
)
def test_grid_finds_all_pairs_within_hamming_distance(
    spark, rng, distance, segment_bits
):
    values = set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))):
        for _ in range(40):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 4, 31, 32, 61, 62, 63], rng.randrange(4)
            )
            bits = centre ^ sum(1 << bit for bit in flipped_bits)
            values.add(int.from_bytes(bits.to_bytes(8), signed=True))
    fingerprints_df = create_small_df(
        spark, [{"fingerprint": value} for value in values] * 2, "fingerprint bigint"
    )
    pairs = itertools.combinations(sorted(values), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert (
        set(find_close_pairs(fingerprints_df, distance, segment_bits).collect())
        == expected
    )


def test_isolated_fingerprints_do_not_probe_the_grid(spark):
    size = 20_000
    unrelated_df = spark.range(size).selectExpr("xxhash64(id) AS fingerprint")
    near_duplicates_df = spark.range(63).selectExpr(
        "xxhash64(id) ^ shiftleft(3L, int(id))"
    )
    with counted_rows(spark) as row_counts:
        pairs = set(
            find_close_pairs(unrelated_df.union(near_duplicates_df), 2).collect()
        )
    assert sorted((a ^ b) % 2**64 for a, b in pairs) == [3 << bit for bit in range(63)]
    assert size < row_counts["shuffled"] < 10 * size


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**10, 10**11])
def test_every_bit_pair_is_excluded_by_some_blocking_mask(count):
    masks = _build_blocking_masks(count, 2)
    for first, second in itertools.combinations(range(64), 2):
        assert any(mask & (1 << first | 1 << second) == 0 for mask in masks)
    assert sum(count / 2 ** (mask % 2**64).bit_count() for mask in masks) < 0.1


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(2, 2), (6, 16)], ids=["masks", "no masks"]
)
def test_null_and_duplicate_fingerprints_add_no_pairs(spark, distance, segment_bits):
    values = [None, None, 0, 0, 3, -1, -1, -(2**63), 2**32 - 1]
    fingerprints_df = create_small_df(
        spark, [{"fingerprint": value} for value in values], "fingerprint bigint"
    )
    pairs = itertools.combinations(sorted(set(values) - {None}), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert (
        set(find_close_pairs(fingerprints_df, distance, segment_bits).collect())
        == expected
    )


@pytest.mark.parametrize("huge", [False, True])
def test_connected_components_of_chain_star_and_pair_graphs(spark, request, huge):
    chain_length = 6 if huge else 200
    if huge:
        request.getfixturevalue("as_if_huge")
    edges = [(n, n + 1) for n in range(chain_length)] + [(-1, -n) for n in range(2, 90)]
    edges += [(1001, 1000), (1000, 1001), (2000, 2001), (2000, 2000)]
    edges_df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    roots = dict(connected_components(edges_df).collect())
    min_node_by_root = {
        root: min(n for n in roots if roots[n] == root) for root in set(roots.values())
    }
    expected = _reference_connected_components(set(itertools.chain(*edges)), edges)
    assert {node: min_node_by_root[root] for node, root in roots.items()} == expected
