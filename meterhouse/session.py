"""SparkSession setup, the shared scratch directory, and session-level helpers."""

import math
import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from meterhouse.schemas import Columns, cast_exprs

# Maximum concurrent partition writers per task before Spark falls back to sorting the remaining rows.
OPEN_FILES_PER_TASK = 16

# Target input size for tasks that buffer rows in memory, where rows take about 15x their compressed size.
SMALL_TASK_BYTES = 16 * 1024**2
SMALL_TASK_ROWS = 500_000

# Up to this row count (about 500 MB of trips), splitting a task is not worth the extra write.
MAX_TASK_ROWS = 3 * SMALL_TASK_ROWS

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_active_settings: dict[tuple[SparkSession, str], ExitStack] = {}
_scratch_tables: dict[str, list[str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("meterhouse")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table.

    Prefer this to ``pin`` for large results: Parquet is compact and supports column pruning downstream.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    _scratch_tables.get(rows.sparkSession.sparkContext.applicationId, []).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize_as_table`` created in this context. Consume results before then.

    Contexts can be nested, but concurrent jobs in the same application must share one context.
    """
    app_id = spark.sparkContext.applicationId
    outer_paths = _scratch_tables.get(app_id)
    created_paths = []
    _scratch_tables[app_id] = created_paths
    try:
        yield
    finally:
        if outer_paths is None:
            del _scratch_tables[app_id]
        else:
            _scratch_tables[app_id] = outer_paths
        for path in created_paths:
            fs, fs_path = hadoop_path(spark, path)
            fs.delete(fs_path, True)


@contextmanager
def _temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, fs_path = hadoop_path(spark, path)
        fs.delete(fs_path, True)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Resolve ``path`` to a Hadoop ``(FileSystem, Path)`` pair using Spark's Hadoop configuration."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def local_frame(
    spark: SparkSession, columns: Columns, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows. Reading it requires no Python worker."""
    if not rows:
        null_exprs = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
        )
        return spark.sql(f"SELECT {null_exprs} LIMIT 0")
    table = pa.table(dict(zip(columns, map(list, zip(*rows)))))
    return spark.createDataFrame(table).selectExpr(*cast_exprs(columns))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _shared_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a SQL setting, reference-counted across threads. The last context to exit restores the previous value."""
    setting_id = (spark, key)
    with _settings_lock:
        if not _setting_ref_counts[setting_id]:
            _active_settings[setting_id] = ExitStack()
            _active_settings[setting_id].enter_context(
                session_settings(spark, {key: value})
            )
        _setting_ref_counts[setting_id] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[setting_id] -= 1
            if not _setting_ref_counts[setting_id]:
                del _setting_ref_counts[setting_id]
                _active_settings.pop(setting_id).close()


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output file writers, so tasks skip sorting their rows by partition.

    Each task writes few partitions, and sorting by a nearly constant string column would double its runtime.
    Contexts may overlap across threads; the last one to exit restores the session's setting.
    """
    return _shared_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
    )


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap scan and shuffle partitions at ``SMALL_TASK_BYTES``, keeping lower session values."""

    def cap_size(size: str | None) -> str:
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", (size or str(SMALL_TASK_BYTES)).lower()
        ).groups()
        return str(
            min(SMALL_TASK_BYTES, int(number) * 1024 ** "bkmgtp".index(unit or "b"))
        )

    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return {key: cap_size(spark.conf.get(key, None)) for key in keys}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes, so more input produces more tasks rather than larger ones.

    Contexts may overlap across threads. Parquet row groups are never split, so an oversized one gets its own task.
    """
    with ExitStack() as stack:
        for key, value in small_task_settings(spark).items():
            stack.enter_context(_shared_setting(spark, key, value))
        yield


@contextmanager
def bounded_tasks(rows: DataFrame, task_rows: float = math.inf) -> Iterator[DataFrame]:
    """Yield ``rows`` under ``small_tasks`` with at most ``MAX_TASK_ROWS`` per task, for use within the context.

    A byte limit alone is not enough: row groups can be any size, and similar rows compress extremely well.
    Rows are therefore counted per partition, and if any is oversized, all rows are rewritten to small scratch files.
    ``task_rows`` is a known upper bound on rows per small task; if it is within the limit, the count is skipped.
    """
    spark = rows.sparkSession
    with small_tasks(spark), ExitStack() as stack:
        oversized_partitions = (
            rows.groupBy(spark_partition_id())
            .count()
            .filter(col("count") > MAX_TASK_ROWS)
        )
        if task_rows > MAX_TASK_ROWS and not oversized_partitions.isEmpty():
            path = stack.enter_context(_temporary_folder(spark, "pieces"))
            rows.write.option("maxRecordsPerFile", SMALL_TASK_ROWS).parquet(path)
            # Set the file open cost to a full task's size so Spark does not pack the files back into one partition.
            stack.enter_context(
                _shared_setting(
                    spark, "spark.sql.files.openCostInBytes", str(SMALL_TASK_BYTES)
                )
            )
            rows = spark.read.schema(rows.schema).parquet(path)
        yield rows


def materialize_in_small_tasks(result: DataFrame, input_rows: int) -> DataFrame:
    """Checkpoint a small result whose tasks buffer all their input rows, such as a distinct count of ids.

    Shuffle partitions are sized by row count and not coalesced by byte size, since ids compress extremely well.
    """
    spark = result.sparkSession
    key = "spark.sql.shuffle.partitions"
    num_partitions = max(int(spark.conf.get(key)), input_rows // SMALL_TASK_ROWS)
    with small_tasks(spark), _shared_setting(
        spark, key, str(num_partitions)
    ), ExitStack() as stack:
        if input_rows > SMALL_TASK_ROWS:
            stack.enter_context(
                _shared_setting(
                    spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
                )
            )
        return pin(result)


def run_together(spark: SparkSession, actions: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently, so executors stay busy during one action's small final stage."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
