"""Sample weights that keep heavily duplicated texts from dominating training, without dropping any rows."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    md5,
    sort_array,
    unhex,
)

from meterhouse.llm.texts import (
    Words,
    apply_arrow_udf,
    to_list_array,
    lengths_to_offsets,
    sanitize_text,
)
from meterhouse.operators.joins import join_lookup, unique_column_name
from meterhouse.session import materialize_as_table

_SHINGLE_WORDS = 5

# Odd multipliers, one per MinHash permutation.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    np.uint64,
)

# DuplicateWeights ignores groups up to this fraction of its sample, so it holds at most
# len(_HASH_MULTIPLIERS) / _MIN_SHARE values.
_MIN_SHARE = 1 / 10_000


def minhash_signatures(words: Words) -> np.ndarray:
    """Compute a short MinHash signature over each text's five-word shingles.

    Near-duplicates share most of their signature values. Texts with no words get zeros.
    """
    encoded_words = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded_words), np.uint64, len(encoded_words)
    )[words.codes]
    shingles = hashes.copy()
    for offset in range(1, _SHINGLE_WORDS):
        shingles *= _HASH_MULTIPLIERS[0]
        shingles[:-offset] += hashes[offset:] * (
            words.rows[offset:] == words.rows[:-offset]
        )
    has_words = words.counts > 0
    signatures = np.zeros((len(has_words), len(_HASH_MULTIPLIERS)), np.uint64)
    for i, multiplier in enumerate(_HASH_MULTIPLIERS):
        signatures[has_words, i] = np.minimum.reduceat(
            shingles * multiplier, lengths_to_offsets(words.counts)[:-1][has_words]
        )
    return signatures.view(np.int64)


def with_duplicate_weights(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``weight`` that sums to about one per group of duplicates, regardless of group or corpus size.

    A text's duplicate count is the frequency of its second most common MinHash value, since a shared line can make
    a single value common. Counts stay in tables, and the texts are shuffled only if the duplicates' weights are too
    large to broadcast.
    """
    digest_col = unique_column_name("_digest", docs)
    keyed_df = docs.withColumn(digest_col, unhex(md5(sanitize_text(text))))
    signatures_df = materialize_as_table(
        keyed_df.select(digest_col, _minhash_column(text).alias("sketch"))
        .groupBy(digest_col, "sketch")
        .count()
    )
    hashes_df = signatures_df.select(
        digest_col, "count", explode("sketch").alias("value")
    )
    shared_hashes_df = materialize_as_table(
        hashes_df.groupBy("value")
        .agg(F.sum("count").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_count = get(sort_array(collect_list("copies"), asc=False), 1)
    weights_df = (
        join_lookup(hashes_df, shared_hashes_df, ["value"])
        .groupBy(digest_col)
        .agg((1 / duplicate_count).alias("weight"))
        .dropna()
    )
    weighted_df = join_lookup(
        keyed_df.drop("weight"), materialize_as_table(weights_df), [digest_col], "left"
    )
    return weighted_df.fillna({"weight": 1.0}).drop(digest_col)


def _minhash_column(text: str) -> Column:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return to_list_array(
            minhash_signatures(Words(texts)).ravel(),
            np.full(len(texts), len(_HASH_MULTIPLIERS)),
        )

    return apply_arrow_udf(
        lambda: compute_signatures, "array<bigint>", sanitize_text(text)
    )


class DuplicateWeights:
    """Counts a sample's MinHash values once, then weights its texts so each large duplicate group sums to about one."""

    def __init__(self, docs: DataFrame, text: str = "text"):
        signatures_df = docs.select(_minhash_column(text).alias("sketch"))
        counts_df = (
            signatures_df.select(explode("sketch").alias("value"))
            .groupBy("value")
            .count()
        )
        self._copies = dict(
            counts_df.filter(col("count") > max(1, _MIN_SHARE * docs.count())).collect()
        )

    def of(self, signatures: np.ndarray) -> np.ndarray:
        """Return the weight for each MinHash signature.

        Uses the second most common value, since a shared line can make a single value common.
        """
        counts = np.array(
            [self._copies.get(value, 1) for value in signatures.ravel().tolist()]
        ).reshape(signatures.shape)
        return 1 / np.sort(counts, axis=1)[:, -2]
