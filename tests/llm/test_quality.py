"""Test the quality rules against reference counts and the shared labels. The junk texts are synthetic."""

import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from meterhouse.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from meterhouse.operators import joins
from tests.compare import explain_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    split_words,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
OTHER_COMMON_WORDS = (
    "der die und den von zum das mit sich des auf für ist dem nicht ein".split()
)

JUNK = [
    " ".join(f"{word}###" for word in prose(501).split()),
    " | ".join(word for word in prose(502, 400).split() if len(word) > 5),
    " ".join(word for word in prose(503, 900).split() if len(word) > 5),
    prose(504).upper(),
    " ".join(str(n * 7919) for n in range(90)),
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def run_quality_checks(spark, texts: list, languages: list) -> list[dict]:
    return collect_sorted(
        evaluate_quality(
            make_documents(spark, texts, lang=pa.array(languages, pa.string()))
        )
    )


def test_counts_match_reference_for_edge_case_borderline_and_long_texts(spark):
    rng = random.Random(4)
    unique_words = [f"w{n}" for n in range(99)]
    random_texts = [
        "".join(rng.choices("ab \n\r#", k=rng.randint(0, 40))) for _ in range(400)
    ]
    borderline_texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:25] + unique_words[:75],
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *borderline_texts,
        " ".join(unique_words[:26] + unique_words[:74]),
        prose(1, 400_000),
    ]
    for row in run_quality_checks(spark, texts, ["en"] * len(texts)):
        assert tuple(row[name] for name in COUNTS) == reference_counts(
            row["text"]
        ), row["text"][:80]
        assert not (row["base_failed"] and row["kept"])


def test_rejects_junk_and_keeps_prose_even_with_wrong_language_label(spark):
    texts = [
        *map(prose, range(60)),
        *(prose(n, common=OTHER_COMMON_WORDS) for n in range(100, 140)),
    ]
    rows = run_quality_checks(
        spark,
        [*texts, prose(200, 3000), prose(201), *JUNK],
        [*"e" * 60, *"d" * 41, None, *"eeee", None],
    )
    assert [row["kept"] for row in rows] == [True] * 102 + [False] * len(JUNK)
    assert not any(row["base_failed"] for row in rows)


def test_near_duplicate_junk_does_not_dominate_language_profile(spark):
    texts = [*map(prose, range(60)), *(f"{JUNK[2]} visit{n}" for n in range(600))]
    assert [row["kept"] for row in run_quality_checks(spark, texts, ["en"] * 660)] == [
        True
    ] * 60 + [False] * 600


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_rare_language_duplicates_count_once_in_large_corpus(spark, broadcast_bytes):
    unique_texts = [prose(1), prose(2), JUNK[3]]
    filler_texts = [f"note {n}" for n in range(40_000)]
    expected = fit_language_profiles(
        make_documents(spark, unique_texts, lang=["rare"] * 3)
    )["rare"]
    duplicates = [JUNK[3], JUNK[3].replace(" ", "\n", 1)]
    docs_df = make_documents(
        spark,
        [*unique_texts, *duplicates, *filler_texts],
        lang=["rare"] * 5 + ["en"] * len(filler_texts),
    )
    with mock.patch.object(joins, "BROADCAST_BYTES", broadcast_bytes):
        actual = fit_language_profiles(docs_df)["rare"]
    assert actual.class_shares == pytest.approx(expected.class_shares)
    assert actual.word_shares == pytest.approx(expected.word_shares)


def test_only_base_rules_apply_without_language_profile(spark):
    rows = run_quality_checks(spark, [prose(1), JUNK[0], "short"], [None] * 3)
    assert [(row["kept"], row["word_distance"]) for row in rows] == [
        (True, None),
        (True, None),
        (False, None),
    ]
    assert run_quality_checks(spark, [], []) == []
    assert [
        row["kept"] for row in run_quality_checks(spark, [None, ""], ["en", "en"])
    ] == [False, False]


def test_fitted_profiles_score_unseen_texts_without_shuffle(spark):
    profiles = fit_language_profiles(
        make_documents(spark, list(map(prose, range(40))), lang=["en"] * 40)
    )
    assert profiles["en"].common_words[:2] == ["the", "of"]
    docs_df = make_documents(spark, [prose(77), JUNK[1]], lang=["en"] * 2).withColumn(
        "kept", lit("clash")
    )
    result_df = evaluate_quality(docs_df, profiles)
    assert [row["kept"] for row in collect_sorted(result_df)] == [
        True,
        False,
    ] and "Exchange" not in explain_plan(result_df)


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distributions = np.array([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    assert jensen_shannon_distance(distributions, distributions[0]) == pytest.approx(
        [0, 0.5579230, 1]
    )
