"""Ridge and logistic regression on numeric and categorical features.

Fitting reduces the data to a summary whose size depends on category cardinality rather than row count.
The fitted model is a column expression over broadcast lookups, so scoring needs no shuffle.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exp,
    from_json,
    get,
    greatest,
    least,
    lit,
    posexplode,
    zeroifnull,
)

from meterhouse.operators.distribution import WEIGHT, value_counts
from meterhouse.session import local_frame, pin

# L2 penalty: shrink each coefficient as if this many rows had shown no effect, to avoid overfitting rare categories.
PRIOR_ROWS = 10

# Least squares holds the full Gram matrix in every task. Larger models are rejected, never truncated.
MAX_EFFECTS = 6000

_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class FeatureSpec:
    """A model's numeric and categorical features.

    Null numeric values are treated as 0. Each category value seen in training, including null, gets its own
    coefficient; unseen values have no effect.
    """

    numbers: Sequence[Column] = ()
    categories: Sequence[Column] = ()


class _FeatureEncoder:
    """Index each categorical feature's training values, reserving its last index for unseen values.

    A model has one coefficient per numeric feature, followed by one per category index.
    """

    def __init__(self, features: FeatureSpec, train_df: DataFrame):
        self.numbers = features.numbers
        self._categories = [value.cast("string") for value in features.categories]
        category_values = train_df.select(
            posexplode(array(*self._categories)).alias("no", "value")
        ).distinct()
        vocabulary = category_values.orderBy("no", "value").take(MAX_EFFECTS + 1)
        if len(vocabulary) > MAX_EFFECTS:
            raise ValueError(f"The categories have more than {MAX_EFFECTS} values.")
        self._values = [
            [row.value for row in vocabulary if row.no == i]
            for i in range(len(self._categories))
        ]
        # The start offset of each categorical feature's coefficients, followed by the total coefficient count.
        self.bounds = list(
            accumulate(
                (len(values) + 1 for values in self._values), initial=len(self.numbers)
            )
        )

    def select(self, df: DataFrame, *passthrough: Column | str) -> DataFrame:
        """Select ``passthrough``, the numeric features as ``_number_<i>`` and the category indices as ``_slot_<i>``."""
        columns = [
            zeroifnull(value).cast("double").alias(f"_number_{i}")
            for i, value in enumerate(self.numbers)
        ]
        for i, (category, values) in enumerate(zip(self._categories, self._values)):
            schema = {f"_found_{i}": "int", f"_value_{i}": "string"}
            index_lookup = local_frame(df.sparkSession, schema, list(enumerate(values)))
            df = df.join(
                broadcast(index_lookup), category.eqNullSafe(col(f"_value_{i}")), "left"
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
            columns.append(
                coalesce(f"_found_{i}", lit(len(values))).alias(
                    f"_slot_{i}", metadata=metadata
                )
            )
        return df.select(*passthrough, *columns)

    def apply(
        self, df: DataFrame, intercept: float, coefficients: Sequence[float], name: str
    ) -> DataFrame:
        """Add the linear predictor (intercept plus weighted features) to ``df`` as column ``name``."""
        terms = [
            col(f"_number_{i}") * coefficients[i] for i in range(len(self.numbers))
        ]
        for i, (start, end) in enumerate(zip(self.bounds, self.bounds[1:])):
            category_coefficients = from_json(
                lit(json.dumps(coefficients[start:end])), "array<double>"
            )
            terms.append(get(category_coefficients, f"_slot_{i}"))
        return self.select(df, *df.columns).select(
            *df.columns, sum(terms, lit(intercept)).alias(name)
        )


def predict_value(
    train_df: DataFrame, label: Column, features: FeatureSpec, df: DataFrame, name: str
) -> DataFrame:
    """Add the ridge regression prediction of ``label`` to ``df``, or null if the training set is empty."""
    encoder = _FeatureEncoder(features, train_df)
    gram = _gram_matrix(train_df, label, encoder)
    if not gram.any():
        return df.withColumn(name, lit(None).cast("double"))
    penalty = np.diag([0, *[PRIOR_ROWS] * encoder.bounds[-1]])
    intercept, *coefficients = np.linalg.solve(
        gram[1:, 1:] + penalty, gram[0, 1:]
    ).tolist()
    return encoder.apply(df, intercept, coefficients, name)


def _gram_matrix(
    train_df: DataFrame, label: Column, encoder: _FeatureEncoder
) -> np.ndarray:
    """Compute the Gram matrix of the label, a constant 1 and the features, in that order.

    Each task computes a partial matrix from its own rows, and a shuffle sums these element-wise.
    """
    *offsets, size = (2 + bound for bound in encoder.bounds)
    num_dense = 2 + len(encoder.numbers)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            dense_values = np.stack(columns[:num_dense])
            category_indices = [
                offset + column for offset, column in zip(offsets, columns[num_dense:])
            ]
            gram[:num_dense, :num_dense] += dense_values @ dense_values.T
            for i, indices in enumerate(category_indices):
                gram[:num_dense] += [
                    np.bincount(indices, weights, size) for weights in dense_values
                ]
                for other_indices in category_indices[i:]:
                    np.add.at(gram.ravel(), indices * size + other_indices, 1.0)
        cells = np.flatnonzero(np.triu(gram))
        yield pa.record_batch([cells, gram.ravel()[cells]], ["cell", "value"])

    terms = encoder.select(
        train_df, label.cast("double").alias("_label"), lit(1.0).alias("_one")
    )
    cells, values = (
        terms.mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    upper = np.zeros((size, size))
    upper.ravel()[cells.to_numpy()] = values.to_numpy()
    return upper + np.triu(upper, 1).T


def predict_probability(
    train_df: DataFrame, label: Column, features: FeatureSpec, df: DataFrame, name: str
) -> DataFrame:
    """Add the logistic regression probability that ``label`` is true to ``df``, strictly between 0 and 1.

    Duplicate examples are collapsed into weighted rows, so with low-cardinality features MLlib fits a small table.
    """
    encoder = _FeatureEncoder(features, train_df)
    encoded = encoder.select(train_df, label.cast("double").alias("label"))
    examples = pin(value_counts(encoded, *encoded.columns))
    count, positives = examples.selectExpr(
        f"zeroifnull(sum({WEIGHT}))", f"zeroifnull(sum({WEIGHT} * label))"
    ).first()
    if positives in (0, count):
        return df.withColumn(name, lit((positives + 1) / (count + 2)))
    # Scale the penalty: per row, logistic loss has at most a quarter of the curvature of least squares.
    estimator = LogisticRegression(
        weightCol=WEIGHT,
        regParam=PRIOR_ROWS / 4 / count,
        standardization=False,
        tol=1e-5,
    )
    model = estimator.fit(_with_feature_vector(examples))
    scored = encoder.apply(
        df, model.intercept, model.coefficients.toArray().tolist(), name
    )
    return scored.withColumn(
        name, clamp(1 / (1 + exp(-col(name))), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the encoded columns into the sparse vector ``features`` without scanning the data."""
    numeric_cols, index_cols = (
        [c for c in df.columns if c.startswith(prefix)]
        for prefix in ("_number_", "_slot_")
    )
    one_hot_cols = [f"{index_col}_flags" for index_col in index_cols]
    encoded = (
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False)
        .fit(df)
        .transform(df)
    )
    return VectorAssembler(
        inputCols=numeric_cols + one_hot_cols, outputCol="features"
    ).transform(encoded)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, returning ``low`` for null."""
    return least(greatest(value, lit(float(low))), lit(float(high)))
