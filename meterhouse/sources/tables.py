"""Plain Parquet tables with a declared schema, overwritten in full or by key.

All writes use Spark's built-in writers, and any Parquet reader can read the output. As with any plain
Parquet table, concurrent writers are not supported.
"""

import math
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
)

from meterhouse.operators.batches import repartition_and_sort
from meterhouse.operators.joins import join_lookup
from meterhouse.schemas import Columns, cast_exprs, ddl
from meterhouse.session import (
    bounded_tasks,
    hadoop_path,
    local_frame,
    pin,
    unsorted_writes,
)

# Target data file size for compaction.
FILE_BYTES = 128 * 1024**2


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a path exists. Works with any file system that Spark can read."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the scheme of the file system that Spark resolves it to."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


@dataclass(frozen=True)
class Table:
    """An unpartitioned table. Reading it before the first write returns an empty DataFrame."""

    spark: SparkSession
    path: str
    columns: Columns

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return local_frame(self.spark, self.columns)
        return (
            self.spark.read.schema(ddl(self.columns))
            .parquet(self.path)
            .selectExpr(*self.columns)
        )

    def read_with_files(self) -> DataFrame:
        """Read the table with the ``file_path`` and ``file_size`` metadata columns. The table must exist."""
        df = self.spark.read.schema(ddl(self.columns)).parquet(self.path)
        return df.select(*self.columns, "_metadata.file_path", "_metadata.file_size")

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def overwrite(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the entire table. Intended for small tables.

        The rows are materialized and passed to ``check`` first, so a failure there leaves the existing data
        intact, and the new rows can be derived from the table itself.
        """
        rows = pin(rows)
        if check:
            check(rows)
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._write_empty(self.path)

    def _write_empty(self, path: str) -> None:
        local_frame(self.spark, self.columns).write.mode("overwrite").parquet(path)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows.selectExpr(*cast_exprs(self.columns)).write.options(**options).parquet(
            self.path, mode
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A partitioned table that replaces rows by key, rewriting only the affected partitions.

    Keys need not be unique. ``partition_value`` derives a short, path-safe partition value from the key
    columns alone; readers of the table need not know about it. It is not recomputed for input rows that
    already have the ``partition`` column.
    """

    key: Sequence[str]
    partition: str
    partition_value: Column
    sort_by: Sequence[str] = ()

    def with_columns(self, extra_columns: Columns) -> "KeyedTable":
        """Return this table with an extended schema. The new columns are null in rows written without them."""
        return replace(self, columns={**self.columns, **extra_columns})

    def clear(self) -> None:
        self.overwrite(local_frame(self.spark, self.columns))

    def partitions_of(self, keys_df: DataFrame) -> set[str]:
        """Return the partition values for the given keys."""
        return {
            row[0] for row in keys_df.select(self.partition_value).distinct().collect()
        }

    def stored_partitions(self) -> set[str]:
        """Return the existing partition values, using a single listing of the table directory."""
        file_system, root = hadoop_path(self.spark, self.path)
        if not file_system.exists(root):
            return set()
        names = (status.getPath().getName() for status in file_system.listStatus(root))
        prefix = f"{self.partition}="
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the others."""
        partition_paths = self._stored_folders(partitions)
        if not partition_paths:
            return local_frame(self.spark, self.columns)
        return self.spark.read.schema(ddl(self.columns)).parquet(*partition_paths)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, which must be stored or materialized."""
        return self._matching(
            self.read_partitions(self.partitions_of(keys_df)), keys_df, "semi"
        )

    def replace(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        partitions: set[str] | None = None,
        max_task_rows: float = math.inf,
    ) -> None:
        """Replace all rows that match ``keys_df`` with ``rows``; keys without new rows are deleted.

        ``keys_df`` must be stored or materialized, and cover every row; pass its ``partitions`` if they are known.
        If a partition receives only new keys, their rows are appended and its existing files are untouched. Other
        partitions are staged and committed once all tasks succeed, so a failed job changes none of them.
        Sorted tables pass ``max_task_rows``, an upper bound on the input rows per task, to ``bounded_tasks``.
        """
        if not self.exists():
            self._swap_in(rows, max_task_rows)
            return

        partitions = partitions or self.partitions_of(keys_df)
        if not partitions:
            return
        existing_keys_df = self.read_partitions(partitions).select(*self.key).distinct()
        replaced_keys_df = keys_df.selectExpr(*self.key, "true AS goes")
        flagged_keys_df = join_lookup(
            existing_keys_df,
            replaced_keys_df,
            self.key,
            "left",
            nulls_match=True,
            salts=1,
        )
        partition_flags = (
            flagged_keys_df.select(self.partition_value, "goes").distinct().collect()
        )
        rewrite_partitions = {
            value for value, is_replaced in partition_flags if is_replaced
        }
        shared_partitions = {
            value for value, is_replaced in partition_flags if not is_replaced
        }
        if self.partition not in rows.columns:
            rows = rows.withColumn(self.partition, self.partition_value)
        if append_partitions := shared_partitions - rewrite_partitions:
            self.append(rows.filter(col(self.partition).isin(append_partitions)))
            rows = rows.filter(~col(self.partition).isin(append_partitions))
            partitions = partitions - append_partitions
            shared_partitions = shared_partitions - append_partitions
        if not partitions:
            return
        if shared_partitions:
            retained_df = self._matching(
                self.read_partitions(shared_partitions), keys_df, "anti"
            )
            rows = rows.selectExpr(*cast_exprs(self.columns)).unionByName(retained_df)
            max_task_rows = math.inf

        # Dynamic partition overwrite skips partitions that receive no rows; detect them by their remaining old files.
        fully_replaced_partitions = partitions - shared_partitions
        old_files = set(self.read_partitions(fully_replaced_partitions).inputFiles())
        self._swap_in(rows, max_task_rows)
        if old_files:
            stale_files = old_files.intersection(
                self.read_partitions(fully_replaced_partitions).inputFiles()
            )
            for partition_dir in {file.split("/")[-2] for file in stale_files}:
                self._write_empty(f"{self.path}/{partition_dir}")

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition value so that a write produces few files per partition."""
        with_partition_df = rows.withColumn(self.partition, self.partition_value)
        return with_partition_df.hint("rebalance", self.partition).drop(self.partition)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert rows, replacing existing rows with the same key. Returns the materialized input rows."""
        rows = pin(self.clustered(rows))
        self.replace(rows, rows)
        return rows

    def compact(self, target_bytes: int = FILE_BYTES) -> dict[str, int]:
        """Compact partitions with over twice as many files as they need, and return their original file counts.

        Merging small files reduces their total size, so partitions are rechecked until no more compaction is needed.
        """
        if target_bytes < 1:
            raise ValueError("The size of a data file must be positive.")
        original_counts, file_counts = {}, {}
        while fragmented := [
            row
            for row in self._crowded(target_bytes)
            if row.files != file_counts.get(row.value)
        ]:
            file_counts = {row.value: row.files for row in fragmented}
            original_counts = file_counts | original_counts
            self._merge(
                {
                    row.value: max(1, round(row.bytes / target_bytes))
                    for row in fragmented
                }
            )
        return original_counts

    def _crowded(self, target_bytes: int) -> list:
        """List data files with Spark and collect the file count and size of each partition that has too many."""
        if not self.exists():
            return []
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        partition_value = regexp_extract(
            "path", f"/{self.partition}=([^/]+)/[^/]+$", 1
        ).alias("value")
        stats_df = files_df.groupBy(partition_value).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )
        return stats_df.filter(
            f"value != '' AND files > 1 + 2 * bytes / {target_bytes}"
        ).collect()

    def _merge(self, file_counts: dict[str, int]) -> None:
        """Rewrite each given partition into its target number of evenly sized files, with one task per file."""
        offsets = list(accumulate(file_counts.values(), initial=0))
        plan_schema = {self.partition: "string", "_files": "int", "_first": "int"}
        plan_df = local_frame(
            self.spark,
            plan_schema,
            list(zip(file_counts, file_counts.values(), offsets)),
        )
        helper_columns = {
            self.partition: self.partition_value.cast("string"),
            "_row": monotonically_increasing_id(),
        }
        df = join_lookup(
            self.read_partitions(file_counts).withColumns(helper_columns),
            plan_df,
            [self.partition],
        )
        df = df.selectExpr(
            *self.columns,
            self.partition,
            "_first + int(pmod(xxhash64(_row), _files)) AS _file",
        )
        if self.sort_by:
            df = repartition_and_sort(df, offsets[-1], col("_file"), self.sort_by)
        else:
            df = df.repartitionById(offsets[-1], "_file")
        replace(self, sort_by=())._swap_in(df)

    def _matching(self, rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            rows, keys_df.select(*self.key), self.key, how, nulls_match=True
        )

    def _stored_folders(self, partitions: Collection[str]) -> list[str]:
        file_system, root = hadoop_path(self.spark, self.path)
        if not file_system.exists(root):
            return []
        suffixes = (f"/{self.partition}={value}" for value in sorted(partitions))
        return [
            self.path + suffix
            for suffix in suffixes
            if file_system.exists(root.suffix(suffix))
        ]

    def _swap_in(self, rows: DataFrame, max_task_rows: float = math.inf) -> None:
        self._write(rows, "overwrite", max_task_rows, partitionOverwriteMode="dynamic")

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        max_task_rows: float = math.inf,
        **options: str,
    ) -> None:
        if self.partition not in rows.columns:
            rows = rows.withColumn(self.partition, self.partition_value)
        rows = rows.selectExpr(*cast_exprs(self.columns), self.partition)
        task_sizing = (
            bounded_tasks(rows, max_task_rows) if self.sort_by else nullcontext(rows)
        )
        with unsorted_writes(rows.sparkSession), task_sizing as rows:
            if self.sort_by:
                rows = rows.sortWithinPartitions(*self.sort_by)
            rows.write.options(**options).parquet(
                self.path, mode, partitionBy=self.partition
            )
