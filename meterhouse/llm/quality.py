"""Quality filters that reject texts whose character or common-word distribution is atypical for their language.

``fit_language_profiles`` aggregates per-language histograms over the whole corpus. ``evaluate_quality`` is then a
narrow transformation that computes each text's base-2 Jensen-Shannon distance from them, which ranges from 0 for
identical distributions to 1 for disjoint ones.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from meterhouse.llm.texts import (
    CHARACTER_CLASSES,
    Words,
    apply_arrow_udf,
    slice_by_bytes,
    count_character_classes,
    to_struct_array,
    sanitize_text,
    flatten_struct,
)
from meterhouse.llm.weights import with_duplicate_weights
from meterhouse.operators.ordering import top_k_per_group

# Profiles are shipped with every task, so a language column with more distinct values than this is rejected.
MAX_LANGUAGES = 10_000

# Lower bounds of the length bins used for words outside a language's common-word list.
_LENGTH_BINS = (0, 1, 4, 6, 10)

# Languages with at least this share of the corpus serve as fallback profiles for mislabeled or unlabeled texts.
_MAJOR_LANGUAGE_SHARE = 0.02

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 3

_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, character_distance double, word_distance double"
)


class QualityLimits(NamedTuple):
    """Quality thresholds. Distance limits assume a long text and are widened for sampling noise in shorter ones."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.35


class LanguageProfile(NamedTuple):
    """Reference distributions for a language. ``word_shares`` covers ``common_words``, then the length bins."""

    corpus_share: float
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 16,
    limits=QualityLimits(),
) -> dict[str, LanguageProfile]:
    """Fit a profile for each non-null language from all its texts that pass the base rules.

    Texts are weighted equally regardless of length, and duplicates share one unit of weight. Character frequencies
    are averaged as square roots, which approximates the Jensen-Shannon centroid and limits the influence of outliers.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in slice_by_bytes(
                    batch.filter(pc.equal(batch["lang"], language))
                ):
                    for kind, names, counts in _weighted_feature_counts(
                        chunk["text"], chunk["weight"].to_numpy(), limits
                    ):
                        labels = {
                            "lang": pa.repeat(language, len(names)),
                            "kind": pa.repeat(kind, len(names)),
                        }
                        yield pa.record_batch(
                            {**labels, "name": names, "votes": counts}
                        ).filter(counts > 0)

    labeled_docs = docs.select(
        sanitize_text(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    weighted_docs = with_duplicate_weights(labeled_docs).dropna(subset="lang")
    partial_counts = weighted_docs.mapInArrow(
        count_features, "lang string, kind string, name string, votes double"
    )
    feature_totals = partial_counts.groupBy("lang", "kind", "name").agg(
        F.sum("votes").cast("float").alias("votes")
    )
    top_k = max(common_words, len(CHARACTER_CLASSES))
    top_features = top_k_per_group(
        feature_totals, ["lang", "kind"], [desc("votes"), "name"], top_k
    )

    counts_by_lang = defaultdict(lambda: defaultdict(dict))
    for row in (
        top_features.orderBy("place").limit(3 * top_k * (MAX_LANGUAGES + 1)).collect()
    ):
        counts_by_lang[row.lang][row.kind][row.name] = row.votes
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang} names more than {MAX_LANGUAGES} languages.")
    total_weight = sum(
        sum(feature_counts["length"].values())
        for feature_counts in counts_by_lang.values()
    )
    return {
        language: _build_language_profile(
            counts_by_lang[language], common_words, total_weight
        )
        for language in sorted(counts_by_lang)
    }


def _weighted_feature_counts(
    texts: pa.Array, weights: np.ndarray, limits: QualityLimits
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield the feature kind, names and weighted counts for character classes, words and length bins."""
    words = Words(texts)
    weights = weights * ~_fails_base_rules(
        words.counts, _count_repeated_words(words), limits
    )
    yield "class", pa.array(CHARACTER_CLASSES), weights @ np.sqrt(
        _normalize_counts(count_character_classes(texts))
    )

    normalized_vocab = words.plain_vocabulary().dictionary_encode()
    word_weights = (weights / np.maximum(words.counts, 1))[words.rows]
    counts = np.bincount(
        normalized_vocab.indices.to_numpy()[words.codes],
        word_weights,
        len(normalized_vocab.dictionary),
    ).astype(float)
    bins = _length_bins(normalized_vocab.dictionary)
    yield "word", normalized_vocab.dictionary, counts * (bins > 0)
    yield "length", pa.array(map(str, _LENGTH_BINS)), np.bincount(
        bins, counts, len(_LENGTH_BINS)
    ).astype(float)


def _build_language_profile(
    feature_counts: dict[str, dict[str, float]],
    n_common_words: int,
    total_weight: float,
) -> LanguageProfile:
    top_words = dict(list(feature_counts["word"].items())[:n_common_words])
    length_counts = np.array(
        [feature_counts["length"].get(str(length), 0.0) for length in _LENGTH_BINS]
    )
    top_word_length_counts = np.bincount(
        _length_bins(pa.array(top_words, pa.string())),
        list(top_words.values()),
        len(_LENGTH_BINS),
    )
    word_counts = np.concatenate(
        [
            list(top_words.values()),
            np.maximum(length_counts - top_word_length_counts, 0),
        ]
    )
    class_sqrt_sums = np.array(
        [feature_counts["class"].get(name, 0.0) for name in CHARACTER_CLASSES]
    )
    return LanguageProfile(
        length_counts.sum() / total_weight,
        _normalize_counts(class_sqrt_sums**2),
        list(top_words),
        _normalize_counts(word_counts),
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: dict[str, LanguageProfile] | None = None,
    *,
    text: str = "text",
    lang: str = "lang",
    limits=QualityLimits(),
) -> DataFrame:
    """Add text statistics, character and word distances, and the ``base_failed`` and ``kept`` flags.

    A text fails the base rules if it has too few words for meaningful histograms (including null texts), or if too
    many of its words fall in repeated trigrams. Any other text is kept if both distances are within the limits for
    its own language or, since labels can be wrong or null, for one of the corpus's major languages. If no profile
    applies, it is kept with null distances. If ``profiles`` is omitted, they are fitted on ``docs``.
    """
    if profiles is None:
        profiles = fit_language_profiles(docs, text=text, lang=lang, limits=limits)

    def evaluate_batch(texts: pa.Array, languages: pa.Array) -> pa.Array:
        words = Words(texts)
        n_repeated = _count_repeated_words(words)
        base_failed = _fails_base_rules(words.counts, n_repeated, limits)
        limit_ratios, distances = _compare_to_profiles(
            words, count_character_classes(texts), languages, profiles, limits
        )
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.per_text(
                pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            ),
            n_symbols=words.per_text(
                pc.count_substring_regex(words.vocabulary, _SYMBOLS).to_numpy()[
                    words.codes
                ]
            ),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeated,
            base_failed=base_failed,
            kept=~base_failed & ~(limit_ratios > 1),
            character_distance=pa.array(distances[0], from_pandas=True),
            word_distance=pa.array(distances[1], from_pandas=True),
        )

    return flatten_struct(
        docs,
        apply_arrow_udf(
            lambda: evaluate_batch,
            _QUALITY_RESULT_SCHEMA,
            sanitize_text(text),
            col(lang).cast("string"),
        ),
    )


def _compare_to_profiles(
    words: Words,
    class_counts: np.ndarray,
    languages: pa.Array,
    profiles: dict[str, LanguageProfile],
    limits: QualityLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's larger distance-to-limit ratio and both distances, or NaN for texts that were not scored."""
    limit_ratios = np.full(len(class_counts), np.nan)
    distances = np.full((2, len(class_counts)), np.nan)
    normalized_vocab = words.plain_vocabulary()
    labels = languages.to_numpy(zero_copy_only=False)
    length_bins = _length_bins(normalized_vocab)
    label_profiles = [
        (profiles[name], labels == name) for name in set(labels) & profiles.keys()
    ]
    fallback_profiles = [
        (profile, True)
        for profile in profiles.values()
        if profile.corpus_share >= _MAJOR_LANGUAGE_SHARE
    ]

    for profile, is_applicable in label_profiles + fallback_profiles:
        is_pending = is_applicable & (words.counts > 0) & ~(limit_ratios <= 1)
        rows = np.flatnonzero(is_pending)
        word_mask = is_pending[words.rows]
        n_bins = len(profile.word_shares)
        common_indices = (
            pc.index_in(
                normalized_vocab, pa.array(profile.common_words, normalized_vocab.type)
            )
            .fill_null(-1)
            .to_numpy()
        )
        bins = np.where(
            common_indices >= 0, common_indices, len(profile.common_words) + length_bins
        )
        flat_indices = words.rows[word_mask] * n_bins + bins[words.codes[word_mask]]
        histograms = np.bincount(
            flat_indices, minlength=len(class_counts) * n_bins
        ).reshape(-1, n_bins)[rows]

        class_distances, class_ratios = _histogram_distances(
            class_counts[rows], profile.class_shares, limits.max_character_distance
        )
        word_distances, word_ratios = _histogram_distances(
            histograms, profile.word_shares, limits.max_word_distance
        )
        max_ratios = np.maximum(class_ratios, word_ratios)
        is_closer = ~(limit_ratios[rows] <= max_ratios)
        limit_ratios[rows[is_closer]], distances[:, rows[is_closer]] = max_ratios[
            is_closer
        ], (class_distances[is_closer], word_distances[is_closer])
    return limit_ratios, distances


def _histogram_distances(
    counts: np.ndarray, expected: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from ``expected`` and its distance-to-limit ratio.

    The limit is widened by twice the divergence expected from sampling noise.
    """
    distance = jensen_shannon_distance(_normalize_counts(counts), expected)
    sampling_divergence = (len(expected) - 1) / (8 * math.log(2) * counts.sum(axis=1))
    return distance, distance / np.sqrt(limit**2 + 2 * sampling_divergence)


def jensen_shannon_distance(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``observed`` and ``expected``."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _length_bins(normalized_words: pa.Array) -> np.ndarray:
    return (
        np.searchsorted(
            _LENGTH_BINS, pc.utf8_length(normalized_words).to_numpy(), side="right"
        )
        - 1
    )


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, limits: QualityLimits
) -> np.ndarray:
    return (n_words < limits.min_words) | (
        100 * n_repeated > limits.max_repeat_percent * n_words
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    ngram_ids = words.rows[starts]
    vocab_size = len(words.vocabulary)
    for offset in range(_REPEAT_WINDOW):
        if ngram_ids.max(initial=0) >= 2**63 // (vocab_size + 1):
            ngram_ids = _factorize(ngram_ids)
        ngram_ids = ngram_ids * vocab_size + words.codes[starts + offset]
    ngram_ids = _factorize(ngram_ids)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.rows), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.per_text(is_covered)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"row": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_trim_whitespace(lines["line"]), ""))
    distinct_lines = lines.group_by(["row", "line"], use_threads=False).aggregate([])
    n_lines, n_distinct = (
        np.bincount(table["row"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return n_lines - n_distinct


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
