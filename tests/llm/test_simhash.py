"""Test SimHash grouping against per-shingle hashing and brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit
from meterhouse.llm.simhash import (
    drop_near_duplicates,
    with_fingerprints,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    split_words,
)


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(bool(words), len(words) - width + 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    component_ids = np.arange(len(fingerprints))
    while not np.array_equal(
        next_ids := np.where(adjacency, component_ids, len(fingerprints)).min(axis=1),
        component_ids,
    ):
        component_ids = next_ids[next_ids]
    return component_ids.tolist()


def synthetic_fingerprints() -> list[int]:
    """Generate singletons, pairs around the distance threshold, a long chain, a dense cluster and many duplicates."""
    rng = random.Random(8)

    def flip_bits(value: int, count: int, bits=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints += [
        flip_bits(value, 1 + index % 6) for index, value in enumerate(fingerprints)
    ]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], 3))
    fingerprints += [
        flip_bits(fingerprints[9], rng.randint(2, 8), range(3, 64, 2))
        for _ in range(700)
    ] + [fingerprints[20]] * 600
    rng.shuffle(fingerprints)
    return fingerprints


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, width):
    docs_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, "a b c d", prose(1, 400_000 if width == 3 else 400)]
    )
    for row in collect_sorted(
        with_fingerprints(
            docs_df.withColumn("fingerprint", lit("clash")), shingle_words=width
        )
    ):
        assert row["fingerprint"] % 2**64 == reference_fingerprint(row["text"], width)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"bucket_size": 24, "pivots": 4},
        {"max_distance": 5, "bucket_size": 200},
        {"max_distance": 0},
    ],
)
def test_pivots_and_bucket_splitting_preserve_connected_components(spark, settings):
    fingerprints = synthetic_fingerprints()
    table = pa.table(
        {
            "doc_id": range(len(fingerprints)),
            "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
        }
    )
    rows = collect_sorted(group_fingerprints(spark.createDataFrame(table), **settings))
    assert [row["component_id"] for row in rows] == reference_components(
        fingerprints, settings.get("max_distance", 3)
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = prose(1, 4000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (4, long_text.upper()),
        (7, None),
        (6, ""),
        (None, prose(3)),
    ]
    rows += [(8, prose(2))] * 3
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "1 AS n", "2 AS component_id"
    )
    expected = [(3, f"{long_text} more"), (6, ""), (None, prose(3)), (8, prose(2))]
    assert_same_rows(
        collect_tuples(drop_near_duplicates(docs_df)),
        [(*row, 1, 2) for row in expected],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
