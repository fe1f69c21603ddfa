"""Test jobs that read published files against a reference implementation that reads one file at a time."""

import gzip
import hashlib
import io
import math
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from meterhouse.plans.steps import files as steps
from meterhouse.schemas import PUBLISHED_NAMES, TRIP_COLUMNS
from meterhouse.warehouse.refined import REPORTS
from tests.compare import select, collect_tuples
from tests.samples import (
    LOADED_AT,
    month_file,
    parquet_bytes,
    make_published_file,
    write_inputs,
)

TYPE_NAMES = {"int32": "int", "int64": "bigint", "timestamp[us]": "timestamp_ntz"}
EXPECTED_TYPES = {
    PUBLISHED_NAMES.get(name, name): data_type
    for name, data_type in TRIP_COLUMNS.items()
}


class File:
    """A published file, decoded without Spark to provide expected results."""

    def __init__(self, response: dict, landed_names: set[str]):
        self.name = response["file_name"]
        self.content = response["content"] or b""
        self.source = self.name.removesuffix(".gz")
        self.is_new = self.source not in landed_names
        self.outcome = "unknown_format"
        self.plain = None
        self.table = None
        if response["http_status"] >= 400:
            self.outcome = "http_error"
        elif self.content[:4] == b"PAR1":
            self.outcome, self.plain = "copied", self.content
        elif self.content[:2] == b"\x1f\x8b":
            try:
                self.outcome, self.plain = "unwrapped", gzip.decompress(self.content)
            except (OSError, EOFError, zlib.error):
                self.outcome = "broken_archive"
        try:
            self.table = pq.read_table(io.BytesIO(self.plain))
        except (OSError, pa.ArrowException):
            self.table = None
        self.readable = self.table is not None

    def raw_rows(self) -> list[dict]:
        def get_typed_value(row: dict, name: str):
            value = row.get(PUBLISHED_NAMES.get(name, name))
            if value is None or (isinstance(value, float) and math.isnan(value)):
                return None
            return {"bigint": int, "double": float}.get(
                TRIP_COLUMNS[name], lambda x: x
            )(value)

        rows = self.table.to_pylist() if self.readable else []
        return [
            {name: get_typed_value(row, name) for name in TRIP_COLUMNS}
            | {"source_file": self.source}
            for row in rows
        ]


class Publisher:
    """The published files in a data directory, with their rows written to a second directory as ``raw_trips``."""

    def __init__(self, data_dir: str, scratch_dir: Path):
        self.data_dir = data_dir
        landed_names = set(
            pq.read_table(f"{data_dir}/landed_files.parquet")["file_name"].to_pylist()
        )
        responses = pq.read_table(f"{data_dir}/published_files.parquet").to_pylist()
        self.files = [File(response, landed_names) for response in responses]
        self.readable = [file for file in self.files if file.readable]
        self.rows = [row for file in self.files for row in file.raw_rows()]
        self.as_raw = write_inputs(
            scratch_dir,
            raw_trips=[row | {"ingested_at": LOADED_AT} for row in self.rows],
        )
        self.valid = Counter(
            dict(
                select(
                    self.as_raw, "SELECT source_file, count(*) FROM trips GROUP BY ALL"
                )
            )
        )

    def counts(self, file: File) -> tuple[int, int]:
        return (file.table.num_rows if file.readable else 0), self.valid[file.source]


@pytest.fixture(scope="module", params=["city", "awkward", "empty"])
def publisher(request, tmp_path_factory) -> Publisher:
    return Publisher(
        request.getfixturevalue(request.param), tmp_path_factory.mktemp("as_raw")
    )


def snapshot_folder(location: str) -> dict[str, tuple[int, bytes]]:
    files = Path(location.removeprefix("file:")).glob("*")
    return {file.name: (file.stat().st_mtime_ns, file.read_bytes()) for file in files}


@pytest.mark.parametrize("row_group_size", [7000, 1_000_000])
def test_rows_are_balanced_across_tasks_when_file_sizes_are_skewed(
    spark, tmp_path, row_group_size
):
    boundaries = [0, *range(3, 100, 3), 150_000, *range(150_001, 150_100, 7)]
    tables = [
        pa.table({"VendorID": range(start, end)}) for start, end in pairwise(boundaries)
    ]
    contents = [parquet_bytes(table, row_group_size=row_group_size) for table in tables]
    files = [
        make_published_file(month_file(1, index), content)
        for index, content in enumerate(contents)
    ]
    df = steps.project_to_schema(spark, write_inputs(tmp_path, published_files=files))
    vendor_ids, partition_ids = zip(
        *collect_tuples(df.selectExpr("vendor_id", "spark_partition_id()"))
    )
    assert sorted(vendor_ids) == list(range(boundaries[-1]))
    partition_sizes = Counter(partition_ids).values()
    assert len(partition_sizes) == min(8, spark.sparkContext.defaultParallelism)
    assert max(partition_sizes) - min(partition_sizes) < len(partition_sizes)
