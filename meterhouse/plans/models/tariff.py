"""Tariff estimation from metered fares using linear regression."""

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, spark_partition_id

from meterhouse.schemas import STANDARD_RATE
from meterhouse.session import local_frame
from meterhouse.sources.inputs import read_raw
from meterhouse.trips.cleaning import hundredths, measured_trips
from meterhouse.trips.validity import DEFAULT_LIMITS, MAX_RIDE_MINUTES, Limits

# Regression features, all in hundredths: the intercept (base fare), miles and minutes.
_FEATURE_TERMS = ("100L", "miles", "minutes")
_TERMS = (*_FEATURE_TERMS, "fare")

_TARIFF_COLUMNS = {
    "pickup_month": "int",
    "trips": "bigint",
    **dict.fromkeys(("base_fare", "per_mile", "per_minute", "rmse"), "double"),
}


def fit_tariff_coefficients(
    raw: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit each month's base fare and per-mile and per-minute rates by least squares; null if not unique.

    Cross products are summed exactly in a single pass. The normal equations for each of the twelve months
    are then solved with rational arithmetic, so detecting a singular system needs no tolerance.
    """
    metered_trips = measured_trips(
        raw.filter(col("rate_code_id") == STANDARD_RATE), limits
    )
    source_cols = {
        "miles": "distance_mi",
        "minutes": "duration_min",
        "fare": "fare_amount",
    }
    terms = [
        hundredths(metered_trips, name).alias(term)
        for term, name in source_cols.items()
    ]
    observations = metered_trips.select(month("pickup_date").alias("month"), *terms)
    tariffs = []
    for month_sums in _sum_cross_products(
        observations.filter(f"fare IS NOT NULL AND minutes <= {MAX_RIDE_MINUTES * 100}")
    ).collect():
        matrix = [
            [
                Fraction(month_sums[_product_expr(row, column)]) / 100**2
                for column in _TERMS
            ]
            for row in _TERMS
        ]
        tariffs.append(
            (month_sums.month, int(matrix[0][0]), *_solve_least_squares(matrix))
        )
    return local_frame(raw.sparkSession, _TARIFF_COLUMNS, tariffs)


def _product_expr(*terms: str) -> str:
    return " * ".join(sorted(terms))


def _sum_cross_products(observations: DataFrame) -> DataFrame:
    """Sum the ``_product_expr`` of every pair of terms by month.

    Only products involving the fare can overflow a bigint. The other terms are therefore pre-aggregated as
    bigints per fare and input partition, and only those few partial sums are cast to decimal.
    """
    feature_products = [
        _product_expr(*pair)
        for pair in combinations_with_replacement(_FEATURE_TERMS, 2)
    ]
    grouped = observations.withColumn("part", spark_partition_id()).groupBy(
        "month", "fare", "part"
    )
    partial_sums = grouped.agg(
        *(
            F.expr(f"CAST(sum({term}) AS decimal(19,0)) AS `{term}`")
            for term in (*feature_products, *_FEATURE_TERMS, "1")
        )
    )
    products = {
        **{name: f"`{name}`" for name in feature_products},
        **{_product_expr(term, "fare"): f"`{term}` * fare" for term in _FEATURE_TERMS},
        _product_expr("fare", "fare"): "`1` * fare * fare",
    }
    return partial_sums.groupBy("month").agg(
        *(F.expr(f"sum({expr})").alias(name) for name, expr in products.items())
    )


def _solve_least_squares(matrix: list[list[Fraction]]) -> list[float | None]:
    """Return the coefficients and RMSE, using Gauss-Jordan elimination on the cross-product matrix.

    After elimination, the last column holds the coefficients followed by the sum of squared errors.
    """
    count = matrix[0][0]
    for i in range(len(matrix) - 1):
        if matrix[i][i] == 0:
            return [None] * len(matrix)
        pivot_row = [value / matrix[i][i] for value in matrix[i]]
        matrix = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    *coefficients, squared_error = (row[-1] for row in matrix)
    return [*map(float, coefficients), sqrt(squared_error / count)]


def fit_monthly_tariff(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate each month's base fare and per-mile and per-minute rates to detect tariff changes."""
    return fit_tariff_coefficients(read_raw(spark, data_dir), limits)
