"""A toxicity classifier: gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon behind the density features is learned from the labels, so it covers any language that they cover.
Training features use out-of-fold lexicons to avoid target leakage, so they resemble the features of unseen texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.llm.texts import (
    Words,
    apply_arrow_udf,
    slice_by_bytes,
    to_list_array,
    to_struct_array,
    sanitize_text,
    flatten_struct,
)
from meterhouse.llm.toxicity_features import (
    STEM_LENGTHS,
    STEM_MARK,
    STRENGTH_THRESHOLDS,
    Lexicon,
    dense_features,
    deobfuscate_vocabulary,
)
from meterhouse.llm.weights import DuplicateWeights, minhash_signatures
from meterhouse.operators.joins import unique_column_name
from meterhouse.session import local_frame, materialize_as_table

_FOLDS = 5
_ROWS_PER_TASK = 10_000

# Minimum leaf size, capped at a quarter of the minority class, to avoid overfitting to a single mislabelled outlier.
_MIN_ROWS_PER_LEAF = 20

# A stem must prefix this many distinct words in toxic texts. A single word's stem would only add false positives.
_WORDS_PER_STEM = 3

# Weight of the uncalibrated probability in the score. It breaks ties between texts on the same calibration step.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Without trees, it predicts the training set's ``toxic_share`` for every text."""

    toxic_share: float
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic. This is a narrow transformation."""
        if self.trees is None:
            return docs.withColumn("score", lit(self.toxic_share))
        features_col, raw_col, calibrated_col = (
            unique_column_name(name, docs)
            for name in ("_features", "_raw", "_calibrated")
        )
        features_df = docs.withColumn(
            features_col, array_to_vector(_features(text, self.lexicon))
        )
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        scored_df = calibration.transform(
            _with_probability(self.trees, features_df, features_col, raw_col)
        )
        score = least(
            lit(1.0), (1 - _TIE_BREAK) * col(calibrated_col) + _TIE_BREAK * col(raw_col)
        )
        return scored_df.withColumn("score", score).drop(
            features_col, raw_col, calibrated_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later runs need neither labels nor training."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        summary = [(self.toxic_share, self.lexicon, self.trees is not None)]
        schema = "toxic_share double, lexicon map<string, double>, has_trees boolean"
        spark.createDataFrame(summary, schema).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        toxic_share, lexicon, has_trees = spark.read.parquet(f"{path}/summary").first()
        if not has_trees:
            return cls(toxic_share, lexicon)
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            toxic_share,
            lexicon,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``.

    At most ``max_rows`` labelled keys are sampled by hash, and the lexicon keeps its ``max_terms`` strongest
    terms. Rows with a null key or any other label are ignored. A duplicate key counts once, and is toxic if any of
    its labels is. Unless both classes are present, the model predicts a constant.
    """
    labels_df = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    )
    labels_df = (
        labels_df.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    # Use as many hash buckets as labels, so that keys that cannot make the sample are filtered out before the sort.
    hash_bucket = pmod(xxhash64("key"), lit(max(1, labels_df.count())))
    sampled_labels_df = broadcast(
        labels_df.filter(hash_bucket < 2 * max_rows + 100)
        .orderBy(hash_bucket, "key")
        .limit(max_rows)
    )
    labelled_df = docs.select(
        col(key).alias("key"), sanitize_text(text).alias("text")
    ).join(sampled_labels_df, "key")
    sample_df = _with_folds(
        materialize_as_table(
            labelled_df.groupBy("key", "label").agg(F.max("text").alias("text"))
        )
    )

    weights = {
        (fold, target): total
        for fold, target, total in sample_df.groupBy("fold", "label")
        .sum("weight")
        .collect()
    }
    toxic_share = sum(total for (_, target), total in weights.items() if target) / (
        sum(weights.values()) or 1
    )
    if len({target for _, target in weights}) < 2:
        return ToxicityModel(toxic_share, {})

    *out_of_fold_lexicons, lexicon = _fit_lexicons(sample_df, toxic_share, max_terms)
    fold_dfs = (
        sample_df.filter(col("fold") == fold).withColumn(
            "features", array_to_vector(_features("text", fold_lexicon))
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    )
    features_df = materialize_as_table(reduce(DataFrame.union, fold_dfs).drop("text"))
    # Deterministic partitioning and row order make training reproducible.
    num_partitions = math.ceil(features_df.count() / _ROWS_PER_TASK)
    features_df = features_df.repartitionById(
        num_partitions, pmod(F.hash("key"), lit(num_partitions))
    ).sortWithinPartitions("key")

    # Hold out fold 0 for calibration, unless that would leave the training set without both classes.
    can_hold_out = len({target for fold, target in weights if fold}) == 2
    is_holdout = (col("fold") == 0) & lit(can_hold_out)
    gbt = GBTClassifier(
        weightCol="weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.2,
        maxBins=64,
        seed=1,
    )
    minority_weight = min(toxic_share, 1 - toxic_share) * sum(weights.values())
    gbt.setMinInstancesPerNode(min(_MIN_ROWS_PER_LEAF, math.ceil(minority_weight / 4)))
    gbt_model = gbt.fit(features_df.filter(~is_holdout))
    return ToxicityModel(
        toxic_share,
        lexicon,
        gbt_model,
        _calibrate(gbt_model, features_df.filter(is_holdout)),
    )


def _with_folds(sample_df: DataFrame) -> DataFrame:
    """Add ``fold`` and ``weight``. Duplicate texts are assigned the same fold and split their weight."""
    duplicate_weights = DuplicateWeights(sample_df)

    def assign_folds_and_weights(texts: pa.Array) -> pa.Array:
        signatures = minhash_signatures(Words(texts))
        return to_struct_array(
            fold=signatures[:, 0] % _FOLDS, weight=duplicate_weights.of(signatures)
        )

    return materialize_as_table(
        flatten_struct(
            sample_df,
            apply_arrow_udf(
                lambda: assign_folds_and_weights, "fold bigint, weight double", "text"
            ),
        )
    )


def _fit_lexicons(
    sample_df: DataFrame, toxic_share: float, max_terms: int
) -> list[dict[str, float]]:
    """Return an out-of-fold lexicon for each fold, followed by one fitted on all folds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slice_by_bytes(batch)):
            words = Words(chunk["text"])
            vocabulary = deobfuscate_vocabulary(words)[0].dictionary_encode()
            codes = vocabulary.indices.to_numpy().astype(np.int64)[words.codes]
            term_ids, row_ids = np.divmod(
                pa.array(codes * len(chunk) + words.rows).unique().to_numpy(),
                len(chunk),
            )
            fold_label_ids = (2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy())[
                row_ids
            ]
            weighted_counts = np.zeros((2 * _FOLDS, len(vocabulary.dictionary)))
            np.add.at(
                weighted_counts,
                (fold_label_ids, term_ids),
                chunk["weight"].to_numpy()[row_ids],
            )
            yield pa.record_batch(
                [vocabulary.dictionary, *weighted_counts], ["term", *count_cols]
            )

    count_cols = [
        f"{label}_{fold}" for fold in range(_FOLDS) for label in ("clean", "toxic")
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    counts_df = sample_df.mapInArrow(
        count_terms,
        ", ".join(["term string", *(f"{name} double" for name in count_cols)]),
    )
    stems = (
        when(length("term") >= n, concat(left("term", lit(n)), lit(STEM_MARK)))
        for n in STEM_LENGTHS
    )
    terms_df = (
        counts_df.groupBy("term")
        .agg(*sum_exprs)
        .withColumn("term", explode(array("term", *stems)))
    )
    in_toxic_text = (
        greatest(*(name for name in count_cols if name.startswith("toxic"))) > 0
    )
    totals_df = (
        terms_df.filter("term != ''")
        .groupBy("term")
        .agg(*sum_exprs, count_if(in_toxic_text).alias("words"))
    )
    totals_df = totals_df.filter(
        ~col("term").endswith(STEM_MARK) | (col("words") >= _WORDS_PER_STEM)
    )

    def compute_strength(excluded_fold: int) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != excluded_fold]
        clean, toxic = (
            sum(col(f"{label}_{fold}") for fold in folds)
            for label in ("clean", "toxic")
        )
        return (
            (_wilson_lower_bound(toxic, clean + toxic) - toxic_share)
            / (1 - toxic_share)
        ).cast("float")

    strengths_df = totals_df.select(
        "term", array(*map(compute_strength, range(_FOLDS + 1))).alias("strengths")
    )
    max_strength = array_max("strengths")
    top_terms = (
        strengths_df.filter(max_strength >= STRENGTH_THRESHOLDS[0])
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        {
            term: strengths[n]
            for term, strengths in top_terms
            if strengths[n] >= STRENGTH_THRESHOLDS[0]
        }
        for n in range(_FOLDS + 1)
    ]


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, or 0 if there are no trials."""
    variance = zeroifnull(try_divide(successes * (trials - successes), trials))
    return (successes + z**2 / 2 - z * sqrt(variance + z**2 / 4)) / (trials + z**2)


def _features(text: str, term_strengths: dict[str, float]) -> Column:
    def build_extractor():
        lexicon = Lexicon(term_strengths)

        def extract_features(texts: pa.Array) -> pa.Array:
            matrix = np.column_stack(list(dense_features(texts, lexicon).values()))
            return to_list_array(matrix.ravel(), np.full(len(texts), matrix.shape[1]))

        return extract_features

    return apply_arrow_udf(build_extractor, "array<double>", sanitize_text(text))


def _with_probability(
    trees: GBTClassificationModel, df: DataFrame, features_col: str, output_col: str
) -> DataFrame:
    model = (
        trees.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(output_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return model.transform(df).withColumn(
        output_col, vector_to_array(col(output_col))[1]
    )


def _calibrate(
    trees: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic calibration curve. Anchor points at 0 and 1 keep it defined even with an empty holdout set."""
    schema = {"raw": "double", "label": "int", "weight": "double"}
    anchors_df = local_frame(
        holdout_df.sparkSession, schema, [(0.0, 0, 1.0), (1.0, 1, 1.0)]
    )
    calibration_df = (
        _with_probability(trees, holdout_df, "features", "raw")
        .select(*schema)
        .union(anchors_df)
    )
    return IsotonicRegression(featuresCol="raw", weightCol="weight").fit(calibration_df)
