"""Load data into the raw layer. A delivery is all rows with the same ``source_file`` and ``revision``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    desc,
    lit,
    nullifzero,
)

from meterhouse.operators.ordering import top_k_per_group
from meterhouse.sources.trip_files import read_landed, verify_landed
from meterhouse.trips.cleaning import without_nan
from meterhouse.warehouse.layer import LoadBatch
from meterhouse.warehouse.layout import Warehouse

DELIVERY_KEY = ("source_file", "revision")


def with_delivery_defaults(df: DataFrame) -> DataFrame:
    """Add ``revision`` (0, a first delivery) and ``ingested_at`` (the current time) if the columns are missing."""
    defaults = {"revision": lit(0), "ingested_at": current_timestamp()}
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def latest_per_file(deliveries: DataFrame) -> DataFrame:
    """Return the highest revision of each file, given one row per delivery."""
    return top_k_per_group(deliveries, ["source_file"], [desc("revision")], 1).drop(
        "place"
    )


def count_deliveries(df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count records to build one load attempt per delivery in ``df``. The raw layer rejects none.

    Each row counts as one record, unless ``weight_col`` gives the number of records it represents.
    """
    counts = df.groupBy(*DELIVERY_KEY).agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("input_rows")
    )
    return counts.withColumns(
        {"valid_rows": col("input_rows"), "reason": lit(None).cast("string")}
    )


def load_deliveries(
    warehouse: Warehouse, df: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Load each file's highest revision in ``df``, unless that revision or a later one is already loaded.

    Returns the journal entries. Pass precomputed ``input_rows`` per delivery as ``counted`` to avoid a scan of ``df``.
    """
    df = without_nan(with_delivery_defaults(df))
    counts = (
        count_deliveries(df)
        if counted is None
        else count_deliveries(counted, "input_rows")
    )
    attempts = warehouse.raw.newer(latest_per_file(counts))
    return warehouse.raw.load(attempts, lambda batch: batch.own_rows(df))


def load_landed(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load files from the landing folder, replacing their existing rows, and return the journal entries.

    ``files`` has ``source_file``, and a ``reason`` for those that failed to land. These, and files that
    are missing or unreadable, are journalled as failed and keep their existing rows.
    """
    return load_verified(warehouse, verify_landed(files, warehouse.landing))


def load_verified(warehouse: Warehouse, verified: DataFrame) -> DataFrame:
    """Like ``load_landed``, but for files already checked by ``verify_landed``."""

    def read_batch(batch: LoadBatch) -> DataFrame:
        return batch.own_rows(
            with_delivery_defaults(
                read_landed(batch.accepted, warehouse.landing, batch.input_rows)
            )
        )

    note = concat(
        nullifzero("lost_ids"), lit(" ids that no bigint can hold were stored as null")
    )
    attempts = verified.withColumns(
        {"revision": lit(0), "valid_rows": col("input_rows"), "note": note}
    )
    return warehouse.raw.load(attempts, read_batch, lined_up=True)
