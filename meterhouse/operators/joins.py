"""Joins of a large, possibly skewed table to a lookup of unknown size."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from meterhouse.session import pin

BROADCAST_BYTES = 64 * 1024**2

# Keys are counted by hash bucket, so hot key detection shuffles a bounded number of rows per task.
_HASH_BUCKETS = 2**16
_SALTS_PER_PARTITION = 4
_BYTES_PER_FIELD = 16

# A Bloom filter has at most this many 64-bit words, which keeps it within BROADCAST_BYTES.
_BLOOM_FILTER_WORDS = 2**22


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def estimate_size_bytes(rows: DataFrame) -> int:
    """Conservatively estimate in-memory size from the row count and the size of variable-length fields."""
    return rows.agg(expr(" + ".join(_size_terms(rows.schema)))).collect()[0][0]


def _size_terms(schema: StructType, prefix: str = "") -> Iterator[str]:
    yield f"count(*) * {_BYTES_PER_FIELD * (len(schema) + 1)}"
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _size_terms(field.dataType, f"{name}.")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            yield f"zeroifnull(sum(octet_length({name})))"
        elif isinstance(field.dataType, (ArrayType, MapType)):
            yield f"zeroifnull(sum(octet_length(to_json({name})))) * {_BYTES_PER_FIELD}"


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether ``join_lookup`` would broadcast a materialized lookup, avoiding a shuffle of the other side."""
    return estimate_size_bytes(lookup) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if they fit ``BROADCAST_BYTES``, for reuse across joins."""
    return broadcast(rows) if estimate_size_bytes(rows) <= BROADCAST_BYTES else rows


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose join key is in ``lookup``, plus some false positives, without shuffling ``rows``.

    Each key sets four bits in one word of a Bloom filter. The false positive rate is about 1% for up to roughly
    20 million keys. It rises beyond that because the filter size is capped.
    """
    key_hash, (word, bits) = _key_hash(rows, on), (
        unique_column_name(name, rows) for name in ("_word", "_bits")
    )
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = lit(0).cast("bigint")
    for shift in (34, 40, 46, 52):
        bit = (shiftrightunsigned(key_hash, shift) % 64).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))
    bloom = lookup.groupBy(word_index.alias(word)).agg(bit_or(mask).alias(bits))
    return rows.join(
        broadcast(bloom),
        (col(word) == word_index) & (col(bits).bitwiseAND(mask) == mask),
        "semi",
    )


def anti_join_known(
    rows: DataFrame, known_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti join wide rows that mostly match ``known_keys``, dropping the matches before shuffling full rows.

    ``known_keys`` should be materialized. If it is too large to broadcast, new keys are found from key columns alone.
    """
    if estimate_size_bytes(known_keys) <= BROADCAST_BYTES:
        return rows.join(broadcast(known_keys), list(on), "anti").select(*rows.columns)
    new_keys = pin(
        rows.select(*on).distinct().join(known_keys.hint("merge"), list(on), "anti")
    )
    return join_lookup(rows, new_keys, on, "semi", nulls_match=True)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    broadcast_bytes: int | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, broadcasting or salting to avoid skew from hot keys.

    The lookup's size is estimated first, so it should be materialized (stored or pinned). If it fits
    ``broadcast_bytes`` (default ``BROADCAST_BYTES``), it is broadcast and ``rows`` are not shuffled. Otherwise a
    sort-merge join is used, after Bloom filtering ``rows`` for inner and semi joins. ``salts`` (by default a few per
    shuffle partition) are allocated by key frequency in ``rows``, so only hot keys' lookup rows are replicated. Pass
    ``salts=1`` to skip skew detection when the keys of ``rows`` are unique. ``how`` is inner, left, semi or anti.
    """
    join_keys = list(on)
    salt_col = unique_column_name("_salt", rows, lookup)
    if estimate_size_bytes(lookup) <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    ):
        lookup = broadcast(lookup)
    else:
        if how in ("inner", "semi"):
            rows = apply_bloom_filter(rows, lookup, join_keys)
        bucket = pmod(_key_hash(rows, join_keys), lit(_HASH_BUCKETS)).cast("int")
        salts = salts or _SALTS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if salts > 1 and (hot_buckets := _find_hot_buckets(rows, bucket, salts)):
            salts_by_bucket = map_from_arrays(
                lit(list(hot_buckets)), lit(list(hot_buckets.values()))
            )
            salt_count = when(
                bucket.isin(list(hot_buckets)), salts_by_bucket[bucket]
            ).otherwise(1)
            # Salt by input partition ID, which is stable across task retries and also spreads duplicate rows.
            rows = rows.withColumn(salt_col, spark_partition_id() % salt_count)
            lookup = lookup.withColumn(
                salt_col, explode(sequence(lit(0), salt_count - 1))
            )
            join_keys.append(salt_col)
        lookup = lookup.hint("merge")

    lookup_aliases = {
        key: unique_column_name(f"_lookup_{key}", rows, lookup) for key in join_keys
    }
    equality_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in lookup_aliases.items()
        )
    )
    return rows.join(lookup.withColumnsRenamed(lookup_aliases), condition, how).drop(
        salt_col, *lookup_aliases.values()
    )


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key cast to its types in ``rows``, so a lookup with narrower types hashes identically."""
    return xxhash64(
        *(col(f"`{key}`").cast(rows.schema[key].dataType.simpleString()) for key in on)
    )


def _find_hot_buckets(rows: DataFrame, slot: Column, salts: int) -> dict[int, int]:
    """Return the salt count of each hash bucket that needs more than one. Collects at most ``_HASH_BUCKETS`` rows."""
    counts = dict(rows.groupBy(slot.alias("slot")).count().collect())
    rows_per_salt = max(1, sum(counts.values()) / salts)
    return {
        bucket: math.ceil(count / rows_per_salt)
        for bucket, count in counts.items()
        if count > rows_per_salt
    }
