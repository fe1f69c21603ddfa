"""Register tables in the Spark catalog and manage their comments and statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from meterhouse.sources.tables import KeyedTable, Table


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Namespace:
    """A catalog schema and the storage location of its tables."""

    name: str
    path: str
    description: str


@dataclass(frozen=True)
class CatalogEntry:
    """An external table in the catalog. Dropping the entry does not delete the data."""

    namespace: Namespace
    name: str
    table: Table
    description: str
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def full_name(self) -> str:
        return f"{self.namespace.name}.{self.name}"

    def register(self) -> None:
        """Create the schema and table if they do not exist, then sync the table metadata."""
        spark = self.table.spark
        table = self.table
        namespace = self.namespace
        if not table.exists():
            table.clear()
        column_defs = [
            (
                f"{name} {dtype} COMMENT {_quote_literal(self.column_descriptions[name])}"
                if name in self.column_descriptions
                else f"{name} {dtype}"
            )
            for name, dtype in table.columns.items()
        ]
        partition_clause = (
            f"PARTITIONED BY ({table.partition} string)"
            if isinstance(table, KeyedTable)
            else ""
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace.name} "
            f"COMMENT {_quote_literal(namespace.description)} LOCATION {_quote_literal(namespace.path)}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({', '.join(column_defs)}) USING parquet {partition_clause} "
            f"COMMENT {_quote_literal(self.description)} LOCATION {_quote_literal(table.path)}"
        )
        location = self._details()["Location"]
        if location.replace(":///", ":/") != table.path:
            raise ValueError(
                f"{self.full_name} already names {location}; choose another catalog prefix."
            )
        self.sync()

    def sync(self) -> None:
        """Sync partitions and refresh cached metadata after data files change, if the table is registered."""
        spark = self.table.spark
        if spark.catalog.tableExists(self.full_name):
            if isinstance(self.table, KeyedTable):
                spark.sql(f"REPAIR TABLE {self.full_name} SYNC PARTITIONS")
            spark.catalog.refreshTable(self.full_name)

    def analyze(self, columns: Sequence[str] = ()) -> None:
        """Compute table size, row count and statistics for the given columns, for use by the optimizer."""
        columns_clause = f" FOR COLUMNS {', '.join(columns)}" if columns else ""
        statement = f"ANALYZE TABLE {self.full_name} COMPUTE STATISTICS{columns_clause}"
        self.table.spark.sql(statement)
        # Spark drops the row count if only the size changed since the last ANALYZE; a second run restores it.
        if not columns and not self.stored_row_count():
            self.table.spark.sql(statement)

    def stored_row_count(self) -> int:
        """Return the row count recorded by the last ``analyze``."""
        _size, row_count = self._details()["Statistics"].split(", ")
        return int(row_count.removesuffix(" rows"))

    def stored_column_details(self, column: str) -> dict[str, str | None]:
        """Return a column's catalog metadata: ``comment``, ``min``, ``max``, ``num_nulls`` and so on."""
        return {
            key: None if value == "NULL" else value
            for key, value in self._details(column).items()
        }

    def stored_descriptions(self) -> tuple[str, str]:
        """Return the namespace and table descriptions from the catalog."""
        catalog = self.table.spark.catalog
        return (
            catalog.getDatabase(self.namespace.name).description,
            self._details()["Comment"],
        )

    def _details(self, column: str = "") -> dict[str, str]:
        rows = self.table.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name} {column}"
        ).collect()
        return {row[0]: row[1] for row in rows}
