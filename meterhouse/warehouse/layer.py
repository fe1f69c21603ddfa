"""A warehouse layer: a table loaded by source file, and the journal that records those loads."""

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    current_timestamp,
    desc,
    expr,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from meterhouse.operators.joins import fits_broadcast, join_lookup, anti_join_known
from meterhouse.operators.ordering import top_k_per_group
from meterhouse.schemas import Columns
from meterhouse.session import OPEN_FILES_PER_TASK, bounded_tasks, pin, small_tasks
from meterhouse.sources.catalog import CatalogEntry
from meterhouse.sources.tables import KeyedTable, Table

logger = logging.getLogger(__name__)

# A load batch (wave) keeps every core busy for a few minutes, which caps the work lost to an interruption.
WAVE_ROWS_PER_CORE = 5_000_000
RETRIES = 2
LOGGED_FILES = 50

# Streamed rows and their journal entries are tagged with their micro-batch, so that a replay can find them.
BATCH_MARKER = "stream_batch"
BATCH_COLUMN: Columns = {BATCH_MARKER: "string"}

# Optional journal columns that a load attempt can set. A note records a non-fatal anomaly.
_ANNOTATION_COLUMNS: Columns = {"note": "string", **BATCH_COLUMN}

JOURNAL_COLUMNS: Columns = {
    "source_file": "string",
    "revision": "int",
    "outcome": "string",
    "reason": "string",
    "input_rows": "bigint",
    "valid_rows": "bigint",
    "rows_before": "bigint",
    "rows_after": "bigint",
    "last_trip_id": "bigint",
    "load_no": "int",
    "recorded_at": "timestamp",
    **_ANNOTATION_COLUMNS,
}


class LoadError(RuntimeError):
    """Raised when some files could not be loaded. Their existing rows are preserved."""


@dataclass(frozen=True)
class LoadBatch:
    """The load attempts for a set of whole table partitions, written and journalled together."""

    attempts: DataFrame
    groups: Sequence[Row]

    @property
    def partitions(self) -> list[str]:
        return [group.file_group for group in self.groups]

    @property
    def input_rows(self) -> int:
        return sum(group.input_rows for group in self.groups)

    @property
    def changed_partitions(self) -> set[str]:
        return {group.file_group for group in self.groups if group.any_accepted}

    @property
    def files(self) -> DataFrame:
        return self.attempts.filter(col("file_group").isin(self.partitions))

    @property
    def accepted(self) -> DataFrame:
        return self.files.filter("reason IS NULL")

    @property
    def _deliveries(self) -> DataFrame:
        return self.accepted.select("source_file", "revision", "file_group")

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this batch's accepted file revisions and add their ``file_group``."""
        first_file = min(group.first_file for group in self.groups)
        last_file = max(group.last_file for group in self.groups)
        # The range filter is only an optimization: it lets the scan skip other batches' row groups.
        in_range = df.filter(col("source_file").between(first_file, last_file))
        return join_lookup(in_range, self._deliveries, ["source_file", "revision"])

    def task_rows(self) -> float:
        """Return an upper bound on ``own_rows`` per small task, or infinity if they are unmeasured or shuffled."""
        max_rows = max(group.task_rows for group in self.groups)
        return (
            max_rows
            if math.isfinite(max_rows) and fits_broadcast(self._deliveries)
            else math.inf
        )


class Layer:
    """A table whose rows are replaced by ``source_file``, with a journal entry for every file load attempt.

    All state is stored in the two tables, so any run can resume an interrupted one.
    """

    def __init__(
        self, entry: CatalogEntry, journal: Table, rows_per_wave: int | None = None
    ):
        self.entry = entry
        self.table: KeyedTable = entry.table
        self.journal = journal
        self._rows_per_wave = rows_per_wave

    def read(self) -> DataFrame:
        return self.table.read()

    def with_columns(self, extra_columns: Columns) -> "Layer":
        """Return a copy of this layer that reads and writes additional columns."""
        entry = replace(self.entry, table=self.table.with_columns(extra_columns))
        return Layer(entry, self.journal, self._rows_per_wave)

    def clear(self) -> None:
        """Truncate the layer. The journal is cleared first, so that it never refers to deleted rows."""
        for table in (self.journal, self.table):
            if table.exists():
                table.clear()
        self.entry.sync()

    def finished(self) -> DataFrame:
        """Return the latest successful journal entry for each file, including files loaded with no rows."""
        succeeded = self.journal.read().filter("outcome != 'failed'")
        return top_k_per_group(succeeded, ["source_file"], [desc("load_no")], 1).drop(
            "place"
        )

    def unfinished(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``source_file`` has not been loaded successfully."""
        if not self.journal.exists():
            return df
        loaded = self.journal.read().filter("outcome != 'failed'").select("source_file")
        return anti_join_known(df, loaded, ["source_file"])

    def newer(self, deliveries: DataFrame) -> DataFrame:
        """Filter ``deliveries`` (one row each) to new files and revisions higher than the loaded one."""
        if not self.journal.exists():
            return deliveries
        loaded = self.finished().select("source_file", col("revision").alias("held"))
        return (
            deliveries.join(loaded, "source_file", "left")
            .filter("held IS NULL OR revision > held")
            .drop("held")
        )

    def next_trip_id(self, min_id: int = 1) -> int:
        """Return a trip ID greater than every stored ID.

        The journal has the highest ID unless a stream appended rows or a run stopped before journalling. A scan
        for higher IDs covers those cases, and Parquet statistics let it skip all other row groups.
        """
        if not self.table.exists():
            return min_id
        lower_bound = max(min_id, self._highest("last_trip_id") + 1)
        max_stored_id = (
            self.read()
            .filter(col("trip_id") >= lower_bound)
            .agg(F.max("trip_id"))
            .collect()[0][0]
        )
        return lower_bound if max_stored_id is None else max_stored_id + 1

    def load(
        self,
        attempts: DataFrame,
        rows_of: Callable[[LoadBatch], DataFrame],
        *,
        lined_up: bool = False,
        sized: bool = False,
    ) -> DataFrame:
        """Replace the given files' rows, atomically per file, and return the new journal entries.

        ``attempts`` has one row per file: ``source_file``, ``revision``, ``input_rows``, ``valid_rows``
        and a ``reason`` if the file is rejected, in which case its existing rows are kept. ``rows_of`` returns
        the new rows for a batch's accepted files. An interruption loses only the current batch. If a batch
        fails, its partitions are retried individually; any that still fail raise ``LoadError`` after the rest load.

        Set ``lined_up`` if the rows are ordered by file and their tasks are already sized by row count.
        Set ``sized`` if ``attempts`` is still unevaluated, uses the same scan as the rows, and gives each file's
        end row offset within a task as ``task_rows``. This lets a sorted table skip its own per-task row count.
        """
        if not sized:
            attempts = attempts.withColumn("task_rows", lit(math.inf))
        with small_tasks(attempts.sparkSession) if sized else nullcontext():
            attempts = pin(
                attempts.withColumn("file_group", self.table.partition_value)
            )
        load_no = self._highest("load_no") + 1
        write = partial(self._write, rows_of=rows_of, lined_up=lined_up)

        errors = []
        for batch in self._plan(attempts):
            if self._try(batch, write, load_no, tries=1):
                retry_batches = (LoadBatch(attempts, [group]) for group in batch.groups)
                errors += filter(
                    None,
                    (
                        self._try(retry, write, load_no, RETRIES)
                        for retry in retry_batches
                    ),
                )
        if not self.table.exists():
            self.table.clear()
        self.entry.sync()
        if errors:
            raise LoadError(
                f"Gave up on {len(errors)} partitions of {self.entry.name}."
            ) from errors[0]

        entries = self.journal.read().filter(col("load_no") == load_no)
        self._log(entries)
        return entries

    def reopen_batch(self, attempts: DataFrame, batch_marker: str) -> DataFrame:
        """Return a micro-batch's pinned attempts that are not yet journalled, after rolling back their rows.

        Usually the micro-batch is new, and Parquet statistics show that there is nothing to roll back.
        """
        if self.journal.exists():
            committed = (
                self.journal.read()
                .filter(col(BATCH_MARKER) == batch_marker)
                .select("source_file")
            )
            attempts = pin(attempts.join(committed, "source_file", "anti"))
        if self.table.exists():
            table = self.table.with_columns(BATCH_COLUMN)
            in_batch = col(BATCH_MARKER).eqNullSafe(batch_marker)
            batch_rows = table.read_partitions(table.partitions_of(attempts)).filter(
                in_batch
            )
            affected_files = pin(
                batch_rows.select("source_file")
                .distinct()
                .join(attempts, "source_file", "semi")
            )
            if not affected_files.isEmpty():
                table.replace(
                    affected_files, table.rows_of(affected_files).filter(~in_batch)
                )
        return attempts

    def append(self, attempts: DataFrame, df: DataFrame, batch_marker: str) -> None:
        """Append a micro-batch's rows and journal the updated totals for each file.

        ``attempts`` comes from ``reopen_batch``, and its ``added_rows`` column is each file's row count in ``df``.
        """
        new_rows = join_lookup(
            df, attempts.select("source_file"), ["source_file"], "semi"
        )
        self.table.with_columns(BATCH_COLUMN).append(
            new_rows.withColumn(BATCH_MARKER, lit(batch_marker))
        )

        loaded = self.finished().select("source_file", struct("*").alias("held"))
        totals = {
            "outcome": lit("appended"),
            "input_rows": expr("input_rows + zeroifnull(held.input_rows)"),
            "valid_rows": expr("valid_rows + zeroifnull(held.valid_rows)"),
            "rows_before": expr("zeroifnull(held.rows_after)"),
            "rows_after": expr("added_rows + zeroifnull(held.rows_after)"),
            "last_trip_id": col("held.last_trip_id"),
            BATCH_MARKER: lit(batch_marker),
        }
        self._record(
            attempts.join(loaded, "source_file", "left").withColumns(totals),
            self._highest("load_no") + 1,
        )
        self.entry.sync()

    def _plan(self, attempts: DataFrame) -> list[LoadBatch]:
        """Split the attempts into batches. Only one summary row per table partition is collected."""
        summaries = attempts.groupBy("file_group").agg(
            F.sum("input_rows").alias("input_rows"),
            F.max("task_rows").alias("task_rows"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            bool_or(isnull("reason")).alias("any_accepted"),
        )
        groups = summaries.collect()
        if any(group.file_group is None for group in groups):
            raise LoadError(
                f"Rows without a source_file cannot be loaded into {self.entry.name}."
            )

        capacity = (
            self._rows_per_wave
            or WAVE_ROWS_PER_CORE * self.table.spark.sparkContext.defaultParallelism
        )
        batches, remaining_capacity = [], 0
        for group in sorted(groups):
            if not batches or group.input_rows > remaining_capacity:
                batches.append([])
                remaining_capacity = capacity
            batches[-1].append(group)
            remaining_capacity -= group.input_rows
        return [LoadBatch(attempts, batch_groups) for batch_groups in batches]

    def _try(
        self, batch: LoadBatch, write: Callable, load_no: int, tries: int
    ) -> Exception | None:
        """Try to commit a batch up to ``tries`` times. Return None on success, otherwise the last error."""
        last_error = None
        for _ in range(tries):
            try:
                self._commit(batch, write, load_no)
                return None
            except (PySparkException, Py4JJavaError) as error:
                logger.warning(
                    "%s: loading %s failed: %.300s",
                    self.entry.name,
                    batch.partitions,
                    error,
                )
                last_error = error
        return last_error

    def _write(self, batch: LoadBatch, rows_of: Callable, lined_up: bool) -> None:
        df = rows_of(batch)
        partitions = batch.changed_partitions
        # A task that hits the open file limit sorts all its remaining rows. Sorted tables already bound task size.
        needs_bound = len(partitions) >= OPEN_FILES_PER_TASK and not (
            lined_up or self.table.sort_by
        )
        with bounded_tasks(df) if needs_bound else nullcontext(df) as df:
            self.table.replace(batch.accepted, df, partitions, batch.task_rows())

    def _commit(self, batch: LoadBatch, write: Callable, load_no: int) -> None:
        entries = batch.files.withColumn("rows_before", lit(0))
        if self.table.exists():
            stats_before = self._stored(batch).agg(count("*").alias("rows_before"))
            entries = batch.files.join(pin(stats_before), "source_file", "left")

        if batch.changed_partitions:
            write(batch)

        last_id = F.max("trip_id") if "trip_id" in self.table.columns else lit(None)
        stats_after = self._stored(batch).agg(
            count("*").alias("rows_after"), last_id.alias("last_trip_id")
        )
        outcome = "CASE WHEN reason IS NOT NULL THEN 'failed' WHEN rows_after = 0 THEN 'cleared' ELSE 'replaced' END"
        entries = entries.join(stats_after, "source_file", "left").fillna(
            0, ["rows_before", "rows_after"]
        )
        self._record(entries.withColumn("outcome", expr(outcome)), load_no)

    def _record(self, entries: DataFrame, load_no: int) -> None:
        defaults = {
            name: lit(None)
            for name in _ANNOTATION_COLUMNS
            if name not in entries.columns
        }
        audit_columns = {"load_no": lit(load_no), "recorded_at": current_timestamp()}
        self.journal.append(
            entries.withColumns(defaults | audit_columns).hint("rebalance")
        )

    def _stored(self, batch: LoadBatch):
        return self.table.read_partitions(batch.partitions).groupBy("source_file")

    def _highest(self, column: str) -> int:
        if not self.journal.exists():
            return 0
        return self.journal.read().agg(zeroifnull(F.max(column))).collect()[0][0]

    def _log(self, entries: DataFrame) -> None:
        """Log up to ``LOGGED_FILES`` entries, failures first. The journal has the full list."""
        for entry in entries.orderBy(isnull("reason"), "source_file").take(
            LOGGED_FILES
        ):
            log_context = (self.entry.name, entry.source_file, entry.revision)
            if entry.reason:
                logger.warning(
                    "%s: %s revision %d refused: %s", *log_context, entry.reason
                )
            else:
                counts = (entry.rows_before, entry.rows_after)
                logger.info(
                    "%s: %s revision %d: %d rows removed, %d inserted",
                    *log_context,
                    *counts,
                )


def require_loaded(entries: DataFrame) -> None:
    """Raise ``LoadError`` if any of the load attempts or journal entries has a rejection reason."""
    failures = entries.filter("reason IS NOT NULL").take(5)
    if failures:
        raise LoadError(
            "; ".join(f"{entry.source_file}: {entry.reason}" for entry in failures)
        )
