"""Read and write tab-separated UTF-8 text for relational database bulk loaders.

Files have no header, and nulls are written as ``\\N``. Strings that are empty or contain a tab, line break or
double quote are double-quoted, with embedded quotes doubled. Backslashes are not escape characters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    sha2,
    when,
)

from meterhouse.functions.exact import nan_to_null
from meterhouse.schemas import Columns, ddl
from meterhouse.session import unsorted_writes

NULL_MARKER = "\\N"

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
ROWS_PER_FILE = 1_000_000

_READ_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
}


def write_bulk_text(
    df: DataFrame, columns: Columns, path: str, partition_col: str
) -> None:
    """Overwrite the export at ``path``, partitioned by the string column ``partition_col``.

    Lines are built from column expressions, because Spark's CSV writer trims and normalizes text.
    """
    line = concat_ws(
        "\t", *(_format_field(name, dtype) for name, dtype in columns.items())
    )
    name = col(partition_col)
    partition_value = when(name.rlike(r"^[a-z][a-z0-9_.-]{0,127}\z"), name).otherwise(
        sha2(name, 256)
    )
    writer = (
        df.select(line, partition_value.alias("file"))
        .write.partitionBy("file")
        .mode("overwrite")
    )
    with unsorted_writes(df.sparkSession):
        writer.options(
            maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
        ).text(path)


def read_bulk_text(spark: SparkSession, columns: Columns, path: str) -> DataFrame:
    """Read an export using its declared schema."""
    # Casting handles any year and fractional-second precision, and is much faster than a timestamp pattern.
    timestamp_cols = [
        name for name, dtype in columns.items() if dtype == "timestamp_ntz"
    ]
    schema = ddl({**columns, **dict.fromkeys(timestamp_cols, "string")})
    df = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, recursiveFileLookup="true")
        .csv(path)
    )
    return df.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
    )


def _format_field(name: str, dtype: str) -> Column:
    value = nan_to_null(name) if dtype == "double" else col(name)
    text = value.cast("string")
    if dtype == "string":
        quote = lit('"')
        quoted = concat(quote, replace(text, quote, lit('""')), quote)
        text = when((text == "") | text.rlike(r'[\t\r\n"]'), quoted).otherwise(text)
    return coalesce(text, lit(NULL_MARKER))
