"""The storage layout of a warehouse: its paths, tables and catalog namespaces."""

import hashlib
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofyear, month, zeroifnull

from meterhouse.functions.file_names import file_group
from meterhouse.operators.constraints import require_primary_key
from meterhouse.schemas import QUARANTINE_COLUMNS, RAW_COLUMNS, TRUSTED_COLUMNS, Columns
from meterhouse.session import new_scratch_path
from meterhouse.sources.catalog import CatalogEntry, Namespace
from meterhouse.sources.tables import KeyedTable, Table, qualified_path
from meterhouse.warehouse.layer import JOURNAL_COLUMNS, Layer
from meterhouse.warehouse.refined import Report

NAMESPACES = {
    "raw": "Every record as it was delivered, aligned to one schema but not filtered.",
    "trusted": "Valid trips, typed and rounded, ready for analysis.",
    "refined": "Small reports derived from the trusted trips.",
    "audit": "What was loaded and what was discarded, and why.",
}


class Warehouse:
    """The landing folder, layers and reports under one location. Creating an instance writes nothing.

    ``location`` defaults to a new folder under ``spark.checkpoint.dir``. Catalog namespaces are named
    ``<catalog_prefix>raw`` and so on; the default prefix is derived from the location to avoid collisions
    between warehouses. Loads commit in batches of about ``rows_per_wave`` rows, which by default scales with
    the cluster's core count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        *,
        catalog_prefix: str | None = None,
        rows_per_wave: int | None = None,
    ):
        self.spark = spark
        self.location = qualified_path(
            spark, location or new_scratch_path(spark, "warehouse")
        )
        if catalog_prefix is None:
            catalog_prefix = (
                f"meterhouse_{hashlib.sha256(self.location.encode()).hexdigest()[:10]}_"
            )
        if not re.fullmatch(r"\w*", catalog_prefix, re.ASCII):
            raise ValueError(
                f"A catalog prefix has letters, digits and underscores only: {catalog_prefix!r}"
            )
        self.catalog_prefix = catalog_prefix
        self.landing = self.path("landing")
        self._rows_per_wave = rows_per_wave

    @classmethod
    def at(cls, spark: SparkSession, location: "Location") -> "Warehouse":
        """Resolve a job's ``location`` argument to a warehouse."""
        return location if isinstance(location, cls) else cls(spark, location)

    @classmethod
    def existing(cls, spark: SparkSession, location: "Location") -> "Warehouse":
        """Like ``at``, but require the trusted table, so a mistyped location is not read as an empty warehouse."""
        warehouse = cls.at(spark, location)
        if not warehouse.trusted.table.exists():
            raise FileNotFoundError(
                f"There is no trusted table under {warehouse.location}."
            )
        return warehouse

    @cached_property
    def raw(self) -> Layer:
        entry = CatalogEntry(
            self._namespace("raw"),
            "yellow_tripdata",
            self.file_table("raw/yellow_tripdata", {**RAW_COLUMNS, "revision": "int"}),
            "All trip records of all loaded files, absurd values included.",
            {
                "source_file": "The file that the record came in; a reload replaces all of its rows."
            },
        )
        return self._layer(entry, "raw_loads")

    @cached_property
    def trusted(self) -> Layer:
        """Each data file is sorted by pickup date, so Parquet page statistics allow data skipping on both dates."""
        table = self.file_table(
            "trusted/trips", TRUSTED_COLUMNS, sort_by=["pickup_date"]
        )
        description = "One row per raw record that passes all eight validity rules."
        return self._layer(
            CatalogEntry(self._namespace("trusted"), "trips", table, description),
            "trusted_loads",
        )

    @cached_property
    def quarantine(self) -> Layer:
        table = self.file_table("audit/quarantine", QUARANTINE_COLUMNS)
        description = "Discarded raw records, each with the first rule that it fails."
        entry = CatalogEntry(self._namespace("audit"), "quarantine", table, description)
        return self._layer(entry, "quarantine_loads")

    def report(self, report: Report) -> CatalogEntry:
        table = self.table(f"refined/{report.name}", report.columns)
        return CatalogEntry(
            self._namespace("refined"), report.name, table, report.description
        )

    def store_report(self, report: Report, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back. A failed write or primary key violation leaves it unchanged."""
        entry = self.report(report)
        entry.table.overwrite(
            df,
            check=report.key
            and (lambda new_df: require_primary_key(new_df, report.key)),
        )
        entry.sync()
        return entry.table.read()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, name: str, columns: Columns) -> Table:
        return Table(self.spark, self.path(name), columns)

    def file_table(
        self, name: str, columns: Columns, sort_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table in which each source file's rows can be replaced independently."""
        group = file_group("source_file")
        return KeyedTable(
            self.spark,
            self.path(name),
            columns,
            ["source_file"],
            "file_group",
            group,
            sort_by,
        )

    def month_table(
        self, name: str, columns: Columns, key: Sequence[str], time_col: str
    ) -> KeyedTable:
        """Return a table for upserts by ``key``, partitioned by the month of year of the key column ``time_col``."""
        return KeyedTable(
            self.spark,
            self.path(name),
            columns,
            key,
            "month",
            month(col(time_col).cast("date")),
        )

    def day_table(
        self, name: str, columns: Columns, key: Sequence[str], time_col: str
    ) -> KeyedTable:
        """Like ``month_table``, but for larger tables: partitioned by day of year, or 0 if ``time_col`` is null."""
        day = zeroifnull(dayofyear(col(time_col).cast("date")))
        return KeyedTable(self.spark, self.path(name), columns, key, "day_of_year", day)

    def _namespace(self, name: str) -> Namespace:
        return Namespace(self.catalog_prefix + name, self.path(name), NAMESPACES[name])

    def _layer(self, entry: CatalogEntry, journal_name: str) -> Layer:
        return Layer(
            entry,
            self.table(f"audit/{journal_name}", JOURNAL_COLUMNS),
            self._rows_per_wave,
        )


# Where a job stores its tables: a path, a configured warehouse, or None for a new scratch warehouse.
Location = str | Warehouse | None
