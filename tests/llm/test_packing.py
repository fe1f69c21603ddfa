"""Test sequence packing against whole-text tokenization and a reference best-fit implementation."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from meterhouse.llm.packing import BestFitPacker, pack_sequences
from tests.compare import records


def checked_sequence_count(packed: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        packed, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"] or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_placement_matches_linear_scan_of_open_bins(lengths, max_open_bins):
    packer, free_capacities, bins_used = BestFitPacker(20, max_open_bins), [], 0
    for length in lengths:
        remaining = min(
            (remaining for remaining in free_capacities if remaining >= length),
            default=20,
        )
        if remaining < 20:
            free_capacities.remove(remaining)
        elif len(free_capacities) == max_open_bins and length < 20:
            free_capacities.remove(min(free_capacities))
        bins_used += remaining == 20
        free_capacities += [remaining - length] * (remaining > length)
        assert packer.place(length)[1] == 20 - remaining
    assert packer.bins_used == bins_used


def test_stream_packing_is_close_to_best_fit_decreasing_and_independent_of_partitioning(
    spark,
):
    length = "IF(id % 3 = 0, 700, pmod(xxhash64(id), 1500) + 1) AS length"
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", length, "'x' AS offset", "1 AS _stream"
    )
    packed, repartitioned = (
        records(pack_sequences(df, pieces_per_stream=2500))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    offline_packer = BestFitPacker(2048, open_bins=len(packed))
    for length in sorted((piece["length"] for piece in packed), reverse=True):
        offline_packer.place(length)
    assert checked_sequence_count(packed, 2048) <= 1.005 * offline_packer.bins_used
    assert (
        sorted(map(str, packed)) == sorted(map(str, repartitioned))
        and len(packed) == 9000
    )


def test_packs_duplicate_and_null_rows_and_handles_empty_input(spark):
    rows = [(1, 0, 6), (1, 0, 6), (None, None, 4), (2, 0, None)]
    pieces_df = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")
    packed = records(pack_sequences(pieces_df, capacity=10))
    assert len(packed) == 4 and checked_sequence_count(packed, 10) == 2
    assert pack_sequences(pieces_df.limit(0)).collect() == []
