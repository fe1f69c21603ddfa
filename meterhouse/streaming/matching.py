"""Streaming refund matching and deduplication, regardless of how far apart related records arrive.

Lateness is unbounded, so state grows with the data. Deduplication state is kept in RocksDB, keyed by the
full record to avoid skew. Payments are stored in Parquet, since very few are ever looked up again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from meterhouse.functions.exact import nan_to_null
from meterhouse.operators.batches import deduplicate_within_batches
from meterhouse.operators.joins import apply_bloom_filter
from meterhouse.schemas import RIDE_KEY, TRIP_COLUMNS, TRUSTED_COLUMNS
from meterhouse.session import pin
from meterhouse.sources.tables import KeyedTable
from meterhouse.streaming.runner import (
    AVAILABLE_NOW,
    LARGE_STATE_SETTINGS,
    Pace,
    Stream,
)
from meterhouse.trips.cleaning import TRUSTED_NAMES, without_nan
from meterhouse.warehouse.layer import BATCH_COLUMN, BATCH_MARKER
from meterhouse.warehouse.layout import Location, Warehouse

_RIDE_COLUMNS = {name: TRUSTED_COLUMNS[name] for name in RIDE_KEY}
_LEDGER_COLUMNS = {
    **_RIDE_COLUMNS,
    "total_amount": "double",
    "pickup_date": "date",
    **BATCH_COLUMN,
}
_MATCH_COLUMNS = {
    **_RIDE_COLUMNS,
    "amount": "double",
    "charges": "bigint",
    "refunds": "bigint",
}
_MATCH_KEY = (*RIDE_KEY, "amount")


def extract_payments(raw_df: DataFrame) -> DataFrame:
    """Return the charges and refunds that have a complete ride key, using trusted-layer column names."""
    return (
        raw_df.withColumnsRenamed(TRUSTED_NAMES)
        .dropna(subset=RIDE_KEY)
        .filter(nan_to_null("total_amount") != 0)
    )


def refund_matches(raw_df: DataFrame, is_new: Column | bool = True) -> DataFrame:
    """Count the charges and refunds in stored rows for each ride and amount that has both.

    Only groups with a row matching ``is_new`` are returned. Few charges are refunded, so a Bloom filter prunes the
    rest before the shuffle. Aggregating gives one row per ride and amount, whereas a join would produce every pair.
    """
    signed_amount = col("total_amount")
    payments_df = extract_payments(raw_df).withColumn("amount", F.abs(signed_amount))
    candidates_df = apply_bloom_filter(
        payments_df, payments_df.filter(signed_amount < 0), _MATCH_KEY
    )
    counts_df = candidates_df.groupBy(*_MATCH_KEY).agg(
        count_if(signed_amount > 0).alias("charges"),
        count_if(signed_amount < 0).alias("refunds"),
        bool_or(lit(is_new)).alias("changed"),
    )
    return counts_df.filter("charges > 0 AND refunds > 0 AND changed").drop("changed")


class RefundSink:
    """A sink that adds each micro-batch's payments to a ledger and upserts the totals of the affected matches.

    Writes are idempotent: a replayed batch replaces its own ledger rows. The ledger is the stream's state, so it
    is stored in the checkpoint directory and shares its lifecycle.
    """

    def __init__(self, stream: Stream, matches_table: KeyedTable):
        name = f"{stream.folder}/ledger"
        key = [BATCH_MARKER, "pickup_date"]
        self._ledger = stream.warehouse.month_table(
            name, _LEDGER_COLUMNS, key, "pickup_date"
        )
        self._matches = matches_table

    def __call__(self, payments_df: DataFrame, batch_marker: str) -> None:
        ledger = self._ledger
        df = payments_df.withColumns(
            {
                BATCH_MARKER: lit(batch_marker),
                "pickup_date": col("pickup_ts").cast("date"),
            }
        )
        keys_df = pin(df.select(*ledger.key).distinct())
        if month_partitions := ledger.partitions_of(keys_df):
            ledger.replace(keys_df, df, month_partitions)
        self._matches.upsert(
            refund_matches(
                ledger.read_partitions(month_partitions),
                col(BATCH_MARKER) == batch_marker,
            )
        )


def deduplicate_records(raw_df: DataFrame) -> DataFrame:
    """Deduplicate trip records, treating NaN as null and negative zero as zero."""
    records_df = deduplicate_within_batches(without_nan(raw_df.select(*TRIP_COLUMNS)))
    # The state store compares keys bytewise; adding zero normalizes -0.0 to 0.0.
    normalized = {
        f"_{name}": col(name) + 0.0
        for name, dtype in TRIP_COLUMNS.items()
        if dtype == "double"
    }
    non_double_columns = [
        name for name, dtype in TRIP_COLUMNS.items() if dtype != "double"
    ]
    return (
        records_df.withColumns(normalized)
        .dropDuplicates([*non_double_columns, *normalized])
        .drop(*normalized)
    )


def stream_match_refunds(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match streaming refunds to their charges, regardless of arrival order."""
    stream = Stream(Warehouse.at(spark, location), "match_payments", pace)
    matches_table = stream.warehouse.day_table(
        "live/refund_matches", _MATCH_COLUMNS, _MATCH_KEY, "pickup_ts"
    )
    payments_df = extract_payments(stream.read(data_dir, "raw_trips")).select(
        *RIDE_KEY, "total_amount"
    )
    stream.for_each_batch(payments_df, RefundSink(stream, matches_table))
    return matches_table.read()


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate streaming trip records within and across files."""
    stream = Stream(Warehouse.at(spark, location), "drop_repeats", pace)
    output_table = stream.warehouse.table("live/distinct_records", TRIP_COLUMNS)
    writer = deduplicate_records(stream.read(data_dir, "raw_trips")).writeStream
    stream.run(
        writer.format("parquet").option("path", output_table.path), LARGE_STATE_SETTINGS
    )
    return output_table.read()
