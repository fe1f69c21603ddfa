"""Load trips into the trusted and quarantine layers.

Every load audits its deliveries with one cheap aggregation before writing. The audit rejects any delivery with
a value that would overflow its column, so that delivery cannot fail the job that writes the valid ones.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
    zeroifnull,
)

from meterhouse.functions.exact import percentage
from meterhouse.operators.constraints import require_not_null
from meterhouse.session import pin, run_together
from meterhouse.trips.cleaning import (
    REQUIRED_COLUMNS,
    overflow_checks,
    rejected_rows,
    trusted_values,
    with_trip_ids,
)
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, is_valid, valid_rows
from meterhouse.warehouse.layer import LoadBatch, require_loaded
from meterhouse.warehouse.layout import Warehouse
from meterhouse.warehouse.raw import (
    DELIVERY_KEY,
    with_delivery_defaults,
    latest_per_file,
    load_deliveries,
)

logger = logging.getLogger(__name__)

# The columns that lookups and reports filter or sort on.
LOOKUP_COLUMNS = ("pickup_date", "dropoff_date", "distance_mi")


def audit_deliveries(raw_df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return one load attempt per delivery, with a rejection ``reason`` if a valid trip overflows a column.

    ``task_rows`` is the highest 1-based position of any of the delivery's records within its Spark task.
    """
    checks = overflow_checks()
    overflow_index = coalesce(
        *(when(check, index) for index, check in enumerate(checks.values()))
    )
    # The lower 33 bits of the ID hold the row number within the task.
    row_position = monotonically_increasing_id() % 2**33 + 1
    checked_df = with_delivery_defaults(raw_df).select(
        *DELIVERY_KEY,
        is_valid(limits).alias("valid"),
        overflow_index.alias("column_no"),
        row_position.alias("place"),
    )
    reasons = lit([f"{name} of a valid trip overflows its column" for name in checks])
    return checked_df.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("input_rows"),
        count_if("valid").alias("valid_rows"),
        get(reasons, F.min(when(col("valid"), col("column_no")))).alias("reason"),
        F.max("place").alias("task_rows"),
    )


def load_audited(
    warehouse: Warehouse,
    attempts_df: DataFrame,
    raw_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    *,
    sized: bool = False,
) -> DataFrame:
    """Load a subset of ``audit_deliveries(raw_df)``, at most one attempt per file, and return the journal entries.

    Set ``sized`` if ``raw_df`` is a plain scan and the audit has not run yet; the audit then also measures the
    size of the write tasks.
    """
    layer, raw_df = warehouse.trusted, with_delivery_defaults(raw_df)
    return layer.load(
        attempts_df,
        lambda batch: build_trusted_trips(
            batch.own_rows(raw_df), limits, layer.next_trip_id()
        ),
        sized=sized,
    )


def load_pending(
    warehouse: Warehouse,
    raw_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    max_files: int | None = None,
) -> DataFrame:
    """Load the files in ``raw_df`` that are not yet in the trusted layer, and return the journal entries.

    ``max_files`` caps the run, e.g. to fit a maintenance window; the next run picks up the remaining files.
    """
    raw_df = warehouse.trusted.unfinished(raw_df)
    attempts_df = latest_per_file(audit_deliveries(raw_df, limits))
    if max_files is not None:
        attempts_df = attempts_df.orderBy("source_file").limit(max_files)
    return load_audited(warehouse, attempts_df, raw_df, limits)


def load_both_layers(
    warehouse: Warehouse, raw_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Load the pending files in ``raw_df`` into the raw and trusted layers, raising if a load fails."""
    loads = [
        lambda: load_deliveries(warehouse, raw_df),
        lambda: load_pending(warehouse, raw_df, limits),
    ]
    _, trusted_entries_df = run_together(warehouse.spark, loads)
    require_loaded(trusted_entries_df)


def load_from_raw_layer(
    warehouse: Warehouse, raw_entries_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Rebuild the trusted trips from the raw layer for the files in the given raw journal entries.

    Only those files' partitions are read. Returns the trusted journal entries.
    """
    raw_table = warehouse.raw.table
    audit_df = audit_deliveries(
        raw_table.read_partitions(raw_table.partitions_of(raw_entries_df)), limits
    )
    attempts_df = (
        raw_entries_df.select(*DELIVERY_KEY)
        .join(audit_df, list(DELIVERY_KEY), "left")
        .fillna(0, ["input_rows", "valid_rows"])
    )

    def build_batch_trips(batch: LoadBatch) -> DataFrame:
        batch_df = batch.own_rows(raw_table.read_partitions(batch.partitions))
        return build_trusted_trips(batch_df, limits, warehouse.trusted.next_trip_id())

    return warehouse.trusted.load(attempts_df, build_batch_trips)


def reclean(
    warehouse: Warehouse, files: Sequence[str] | None, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Reprocess the stored raw rows of ``files`` (all files if ``None``) and return the new journal entries.

    Each file's trips are replaced atomically, and ``LoadError`` is raised afterwards if any file was rejected.
    Files missing from the raw layer are skipped and keep their existing trips.
    """
    loaded_df = warehouse.raw.finished()
    selected_df = (
        loaded_df
        if files is None
        else loaded_df.filter(col("source_file").isin(list(files)))
    )
    entries_df = load_from_raw_layer(warehouse, pin(selected_df), limits)
    require_loaded(entries_df)
    return entries_df


def apply_deliveries(
    warehouse: Warehouse,
    raw_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    *,
    skip_superseded: bool = False,
) -> None:
    """Apply deliveries newer than those in the trusted layer, in revision order for each file.

    Each round loads the next revision of every file, so the number of loads is the maximum delivery count per
    file. With ``skip_superseded``, a valid delivery is skipped if a later valid one would overwrite it anyway.
    """
    attempts_df = warehouse.trusted.newer(audit_deliveries(raw_df, limits))
    revision_window = Window.partitionBy("source_file").orderBy("revision")
    if skip_superseded:
        later_valid_count = count_if(isnull("reason")).over(
            revision_window.rowsBetween(1, Window.unboundedFollowing)
        )
        attempts_df = attempts_df.withColumn("sound_later", later_valid_count).filter(
            "reason IS NOT NULL OR sound_later = 0"
        )
    attempts_df = pin(
        attempts_df.withColumn("turn", row_number().over(revision_window))
    )
    num_rounds = attempts_df.agg(zeroifnull(F.max("turn"))).collect()[0][0]
    for round_number in range(1, num_rounds + 1):
        load_audited(
            warehouse, attempts_df.filter(col("turn") == round_number), raw_df, limits
        )


def load_quarantine(
    warehouse: Warehouse,
    attempts_df: DataFrame,
    raw_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replace the quarantined rows of the audited files, and return the journal entries."""
    raw_df = with_delivery_defaults(raw_df)
    return warehouse.quarantine.load(
        attempts_df, lambda batch: rejected_rows(batch.own_rows(raw_df), limits)
    )


def build_trusted_trips(raw_df: DataFrame, limits: Limits, first_id: int) -> DataFrame:
    """Convert the valid audited records to the trusted schema, assigning trip IDs starting at ``first_id``."""
    trips_df = valid_rows(raw_df, limits).select(
        *trusted_values().values(), *{"file_group"}.intersection(raw_df.columns)
    )
    return with_trip_ids(require_not_null(trips_df, REQUIRED_COLUMNS), first_id)


def finalize(warehouse: Warehouse) -> DataFrame:
    """Register and analyze the trusted table, and return a row count reconciliation per file and overall.

    The total row has a null ``source_file`` and is also logged.
    """
    warehouse.trusted.entry.register()
    warehouse.trusted.entry.analyze(LOOKUP_COLUMNS)

    per_file_df = warehouse.trusted.finished().selectExpr(
        "source_file", "input_rows AS raw_rows", "rows_after AS kept_rows"
    )
    total_df = per_file_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("raw_rows", "kept_rows"))
    )
    discarded_rows = col("raw_rows") - col("kept_rows")
    discarded_pct = zeroifnull(
        percentage(discarded_rows, col("raw_rows"), places=2)
    ).cast("decimal(5,2)")
    counts_df = per_file_df.unionByName(total_df, allowMissingColumns=True)
    summary_df = pin(
        counts_df.withColumns(
            {"discarded_rows": discarded_rows, "discarded_pct": discarded_pct}
        )
    )

    (total,) = summary_df.filter("source_file IS NULL").collect()
    logger.info(
        "trips: %d kept, %d discarded (%s%%)",
        total.kept_rows,
        total.discarded_rows,
        total.discarded_pct,
    )
    return summary_df
