"""Builders for test input tables. All records and files are synthetic."""

import gzip
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.schemas import (
    DROPOFF,
    MONEY_COLUMNS,
    PICKUP,
    PUBLISHED_NAMES,
    TRIP_COLUMNS,
)
from meterhouse.sources.inputs import INPUT_TABLES

LOADED_AT = datetime(2023, 2, 6, 9, tzinfo=UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Deliberately malformed store_and_fwd_flag values.
EDGE_CASE_FLAGS = [
    "",
    " N",
    "y",
    "não",
    "N\tY",
    'N"',
    '""',
    "N\\",
    "N\nN",
    "N\r\nN",
    "N\r",
    "\\N",
    "#",
    "Y" * 40_000,
]


def month_file(month: int, part: int | None = None) -> str:
    return f"yellow_tripdata_2022-{month:02d}{'' if part is None else f'_{part:06d}'}.parquet"


def trip(
    pickup="2022-02-01 12:00:00",
    seconds=600,
    miles=1.0,
    total=5.0,
    file=month_file(2),
    **others,
) -> dict:
    """Build a raw trip record that is valid by default."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    return {
        "vendor_id": 1,
        PICKUP: start,
        DROPOFF: end,
        "trip_distance": miles,
        "pu_location_id": 1,
        "do_location_id": 2,
        "total_amount": total,
        "source_file": file,
        "ingested_at": LOADED_AT,
        "delivered_at": LOADED_AT,
        **others,
    }


def arrow_table(rows, columns) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_part(data_dir: Path, table_name: str, rows) -> None:
    """Append a part file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(rows, INPUT_TABLES[table_name]),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def as_published(rows) -> pa.Table:
    """Convert trip records to an Arrow table with the publisher's column names."""
    table = arrow_table(rows, TRIP_COLUMNS)
    return table.rename_columns(
        [PUBLISHED_NAMES.get(name, name) for name in table.column_names]
    )


def parquet_bytes(table: pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def make_published_file(name: str, content, status: int = 200) -> dict:
    """Build the publisher's HTTP response for a source file. ``content`` is bytes, None or a list of trip records."""
    if isinstance(content, list):
        content = parquet_bytes(as_published(content))
    return {"file_name": f"{name}.gz", "http_status": status, "content": content}


def make_landed_file(name: str) -> dict:
    return {"file_name": name, "size_bytes": 0, "modified_at": LOADED_AT}


def boundary_trips() -> list[tuple[dict, int]]:
    """Return records on both sides of each validation boundary, paired with the first rule they fail (0 if valid)."""
    return [
        (trip("2022-06-17 10:00:00", 900, 2.5, 15.3), 0),
        (trip("2022-06-17 10:00:00", 900, 2.5, 15.3), 0),
        (trip("2022-06-17 23:50:00", 1200, 5.0, 22.0), 0),
        (trip("2022-06-16 23:55:00", 300, 1.0, 8.0), 0),
        (trip("2022-06-17 23:59:00", 60, 0.5, 0.0), 0),
        (trip("2022-01-01 00:00:00", 86_400, 10.0, 40.0), 0),
        (trip("2022-12-31 23:59:59", 600, 3.0, 12.0), 0),
        (trip("2022-06-13 01:00:00", 36_000, 1000.0, 900.0), 0),
        (trip("2022-03-13 01:30:00", 7200, 1.005, 2.675), 0),
        (trip(seconds=100, miles=0.004, total=3.0), 0),
        (trip(pickup=None), 1),
        (trip(seconds=None), 1),
        (trip(seconds=0), 2),
        (trip(seconds=-300), 2),
        (trip("2021-12-31 23:59:59"), 3),
        (trip("2023-01-01 00:00:00"), 3),
        (trip(miles=0.0), 4),
        (trip(miles=None), 4),
        (trip(seconds=72_000, miles=1000.004), 5),
        (trip(seconds=59, miles=0.5), 6),
        (trip(seconds=86_401), 6),
        (trip(total=-0.004), 7),
        (trip(total=math.nan), 7),
        (trip(seconds=1560, miles=990.0, total=25.0), 8),
    ]


def random_trips(count: int, seed: int, files) -> list[dict]:
    """Generate low-cardinality records so that ties, duplicates, refunds and boundary values occur often."""
    rng = random.Random(seed)

    def weighted_choice(common, rare):
        return rng.choice(common if rng.random() < 0.9 else rare)

    starts = [
        "2022-03-13 01:55",
        "2022-11-06 00:55",
        "2022-06-16 23:50",
        "2022-06-17 23:55",
        "2022-12-31 23:40",
    ]
    starts += [
        "2022-01-01 00:00",
        "2022-02-28 23:58",
        "2022-12-01 00:00",
        "2022-07-04 12:00",
    ]
    rows = []
    while len(rows) < count:
        start = weighted_choice(
            starts, [None, "1970-01-01 00:00", "1969-12-31 23:50", "2087-05-05 05:05"]
        )
        offset = timedelta(
            seconds=rng.choice([0, 0, 30, 60, 60.000001, 299.999999, 300, 600, 1234.5])
        )
        amounts = {
            name: weighted_choice(
                [0.0, 0.5, 1.005, 2.675, 7.25], [None, math.nan, -0.0, -1.005]
            )
            for name in MONEY_COLUMNS
        }
        amounts["total_amount"] = weighted_choice(
            [0.0, 9.995, 14.160000000000002, 52.8], [None, math.nan, -0.0, -3.0]
        )
        row = trip(
            start and datetime.fromisoformat(start) + offset,
            seconds=weighted_choice(
                [60, 120, 300, 330, 600.3, 4000, 86_400],
                [None, 0, -5, 0.5, 59.999999, 90_000, 1e9],
            ),
            miles=weighted_choice(
                [
                    0.004,
                    0.5,
                    1.005,
                    1.01,
                    5 / 3,
                    1.6666666666666665,
                    10 / 3,
                    29.995,
                    39.0625,
                    1000.0,
                ],
                [None, math.nan, 0.0, -0.0, -2.0, 1500.0, 3.4e38, math.inf, -math.inf],
            ),
            file=rng.choice(files),
            vendor_id=weighted_choice([1, 2], [None, 2**40]),
            passenger_count=weighted_choice(
                [1.0, 2.0], [None, math.nan, 0.49999999999999994, 2.5, -2.5]
            ),
            rate_code_id=weighted_choice([1.0], [None, math.nan, 1.4, 99.0]),
            store_and_fwd_flag=weighted_choice(["N", "Y", None], EDGE_CASE_FLAGS),
            pu_location_id=weighted_choice([1, 1, 2, 3], [None, 0, 999]),
            do_location_id=weighted_choice([1, 2, 4], [None, -7]),
            payment_type=weighted_choice([1, 1, 2], [None, 0]),
            **amounts,
        )
        refund = row | {"total_amount": -(row["total_amount"] or 0.0)}
        rows += [
            row,
            *rng.choice(
                [
                    [],
                    [],
                    [],
                    [row],
                    [row | {"source_file": rng.choice(files)}],
                    [refund] * 2,
                ]
            ),
        ]
    return rows


def edge_case_files() -> list[dict]:
    """Build published files covering each kind of schema drift, plus deliberately corrupt files."""
    table = as_published(random_trips(60, 5, [""]))
    baseline = parquet_bytes(table)
    int_values = pa.array(range(table.num_rows), pa.int32())
    drifted = (
        table.set_column(0, "VendorID", int_values)
        .set_column(3, "passenger_count", int_values.cast("int64"))
        .set_column(
            9, "payment_type", pa.array([math.nan, *[2.0] * (table.num_rows - 1)])
        )
        .rename_columns({"airport_fee": "Airport_fee"})
        .append_column("meter_build", pa.repeat("r7", table.num_rows))
    )
    contents = [
        baseline,
        baseline,
        gzip.compress(baseline),
        gzip.compress(baseline[:100]) + gzip.compress(baseline[100:]),
        parquet_bytes(table, row_group_size=7),
        parquet_bytes(drifted.select(drifted.column_names[::-1])),
        parquet_bytes(
            table.append_column("Airport_fee", pa.repeat(9.0, table.num_rows))
        ),
        parquet_bytes(table.drop_columns(["trip_distance"])),
        parquet_bytes(table.slice(0, 0)),
        parquet_bytes(pa.table({"something_else": [1, 2, 3]})),
        baseline[:-20],
        baseline[:4] + bytes(300) + baseline[304:],
        gzip.compress(baseline)[:-9],
        gzip.compress(b"no trips today"),
        b"<html>Try again later</html>",
        b"\x1f",
        b"",
        None,
    ]
    files = [
        make_published_file(month_file([3, 6, 9][i % 3], 997 + i), content)
        for i, content in enumerate(contents)
    ]
    misnamed_files = [
        make_published_file(name, baseline)
        for name in ("../escape.parquet", "trips (cópia) 100%.parquet", "_a:b")
    ]
    return [
        *files,
        *misnamed_files,
        make_published_file(month_file(3), baseline),
        make_published_file(month_file(6, 5), baseline, status=503),
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    files = [
        month_file(3),
        month_file(6),
        month_file(6, 1),
        month_file(6, 2),
        month_file(6).upper(),
    ]
    files += ["", "007", "a/b=c %20 é", "yellow_tripdata_2022-13.parquet"]

    def make_revision(file: str, revision: int, rows: list[dict]) -> list[dict]:
        return [row | {"source_file": file, "revision": revision} for row in rows]

    raw_rows = [row for row, _ in boundary_trips()] + random_trips(700, 1, files)
    raw_rows += [
        trip(miles=0.0, file="all bad"),
        trip("2022-10-10 10:10:10", file=month_file(6)),
    ]
    revised_rows = [row for row in raw_rows if row["source_file"] == month_file(3)][
        10:
    ] + random_trips(10, 2, files)
    return {
        "raw_trips": raw_rows,
        "reissued_trips": [
            *make_revision(
                month_file(3), 1, [*revised_rows, trip(tip_amount=math.inf)]
            ),
            *make_revision(month_file(3), 3, revised_rows),
            *make_revision(month_file(2), 1, [trip(miles=0.0, fare_amount=1e12)]),
            *make_revision(
                month_file(6, 1), 1, [trip("2022-08-08 08:08:08", total=99_999_999.994)]
            ),
            *make_revision(month_file(6, 1), 2, [trip(total=99_999_999.995)]),
            *make_revision("a/b=c %20 é", 1, [trip(miles=None)]),
            *make_revision("new", 2, [trip("2022-09-09 09:09:09")]),
            *make_revision("new and too crowded", 1, [trip(passenger_count=32_767.5)]),
        ],
        "published_files": edge_case_files(),
        "landed_files": [
            make_landed_file(name)
            for name in (
                month_file(3, 997),
                month_file(6, 998) + ".gz",
                month_file(9, 999).upper(),
            )
        ],
        "zones": [
            {"location_id": 1, "zone_name": "Harbour", "district": "East"},
            {"location_id": 2, "zone_name": "Harbour", "district": "east "},
            {"location_id": 3, "zone_name": None, "district": None},
            {"location_id": 4, "zone_name": "Höhe", "district": "unknown"},
        ],
    }
