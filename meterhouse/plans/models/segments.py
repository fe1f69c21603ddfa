"""Trip segmentation using k-means clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from meterhouse.operators.clustering import k_means
from meterhouse.session import local_frame
from meterhouse.sources.inputs import read_trips
from meterhouse.trips.cleaning import hundredths
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits

# Maps each clustering feature to its source column. Features are computed as ln(1 + value).
FEATURE_COLUMNS = {
    "log_miles": "distance_mi",
    "log_minutes": "duration_min",
    "log_total": "total_amount",
}


def fit_segment_centroids(trips: DataFrame, segments: int = 5) -> DataFrame:
    """Return the k-means centroids with exact cluster sizes, numbered by ascending trip distance."""
    features = [
        log1p(hundredths(trips, source_col) / 100).alias(name)
        for name, source_col in FEATURE_COLUMNS.items()
    ]
    centroids = k_means(trips.select(*features), segments, cell=0.1, tolerance=0.01)
    schema = {
        "segment_no": "int",
        "trips": "bigint",
        **dict.fromkeys(FEATURE_COLUMNS, "double"),
    }
    rows = [
        (segment_no, size, *centroid)
        for segment_no, (centroid, size) in enumerate(centroids, start=1)
    ]
    return local_frame(trips.sparkSession, schema, rows)


def trip_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Cluster the trusted trips into segments by distance, duration and total amount."""
    return fit_segment_centroids(read_trips(spark, data_dir, limits), segments)
