"""Schemas of the trip tables, as ordered ``{name: SQL type}`` mappings."""

from collections.abc import Mapping

Columns = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The 19 columns of a trip record, using their raw-layer names.
TRIP_COLUMNS: Columns = {
    "vendor_id": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "rate_code_id": "double",
    "store_and_fwd_flag": "string",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# The four trip columns that are named differently in the published files.
PUBLISHED_NAMES = {
    "vendor_id": "VendorID",
    "rate_code_id": "RatecodeID",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
}

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
CHARGE_COLUMNS = tuple(name for name in MONEY_COLUMNS if name != "total_amount")
CODE_COLUMNS = ("passenger_count", "rate_code_id", "payment_type")

# The payment type for card payments and the rate code for standard metered fares.
CARD_PAYMENT_TYPE = 1
STANDARD_RATE = 1

RAW_COLUMNS: Columns = {
    **TRIP_COLUMNS,
    "source_file": "string",
    "ingested_at": "timestamp",
}

TRUSTED_COLUMNS: Columns = {
    "trip_id": "bigint",
    "vendor_id": "bigint",
    "pickup_ts": "timestamp_ntz",
    "dropoff_ts": "timestamp_ntz",
    "pickup_date": "date",
    "dropoff_date": "date",
    "passenger_count": "smallint",
    "distance_mi": "decimal(10,2)",
    "distance_km": "decimal(10,2)",
    "duration_min": "decimal(10,2)",
    "rate_code_id": "smallint",
    "store_and_fwd_flag": "string",
    "pickup_zone_id": "bigint",
    "dropoff_zone_id": "bigint",
    "payment_type": "smallint",
    **dict.fromkeys(MONEY_COLUMNS, "decimal(10,2)"),
    "source_file": "string",
}

QUARANTINE_COLUMNS: Columns = {
    "rule_no": "int",
    **TRIP_COLUMNS,
    "source_file": "string",
}

ROUTE = ("pickup_zone_id", "dropoff_zone_id")

# Best available natural key for a ride. It is not unique: duplicates and refunds share it.
RIDE_KEY = ("vendor_id", "pickup_ts", "dropoff_ts", *ROUTE)


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def cast_exprs(columns: Columns) -> list[str]:
    """Build ``selectExpr`` expressions that select these columns in order and cast them to their declared types."""
    return [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]
