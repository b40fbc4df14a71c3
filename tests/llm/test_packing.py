"""Tests for document chunking and sequence packing."""

import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewatch.llm import queries
from gradewatch.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.comparison import assert_same_rows


def _reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining.append(current_bin.pop())
            for length in pair:
                current_bin.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        bins.append(current_bin)
    return bins


def validate_and_count_sequences(packed_pieces: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_swapping_shortest_item_for_a_pair_saves_a_bin():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [[lengths[i] for i in indices] for indices in best_two_fit(lengths, 10)] == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_brute_force_reference(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(itertools.chain(*bins)) == list(range(len(lengths)))
    assert [
        [lengths[i] for i in indices] for indices in bins
    ] == _reference_best_two_fit(lengths, 30)


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(best_two_fit([length], 10))


def test_sharding_splits_hot_key_and_is_independent_of_partitioning(spark, request):
    pieces_df = spark.range(900).selectExpr(
        "greatest(id, 300) AS doc_id",
        "0 AS piece",
        "1 + pmod(hash(doc_id), 60) AS length",
        "'extra' AS serial",
        "'old' AS `offset`",
    )
    packed_df = pack_pieces(pieces_df, 100, shard_pieces=150)
    rows = packed_df.collect()
    assert len(rows) == 900
    assert (
        validate_and_count_sequences(rows, 100)
        <= 1.1 * sum(row.length for row in rows) / 100
    )
    assert max(Counter(row.sequence_id % 6 for row in rows).values()) < 200
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        pack_pieces(pieces_df.repartition(3), 100, shard_pieces=150), packed_df
    )
