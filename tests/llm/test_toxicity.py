"""Test the toxicity classifier on held-out data. All toxic texts are synthetic."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from meterhouse.llm.toxicity import ToxicityModel, fit_toxicity
from meterhouse.llm.toxicity_features import (
    STRENGTH_THRESHOLDS,
    Lexicon,
    dense_features,
)
from tests.compare import explain_plan, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    split_words,
)

LABEL_COLUMNS = "doc_id bigint, toxic int"


def make_toxic_text(seed: int) -> str:
    """Generate prose with invented insults that share a stem and can only be learned from labels."""
    return f"{prose(seed, 40)} zorqux{'aeiou'[seed % 5]} {prose(seed + 1, 40)} zorqux{'klmnprs'[seed % 7]}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 600 texts plus 600 duplicates of one toxic text."""
    texts = [make_toxic_text(n) if n % 6 == 0 else prose(n, 82) for n in range(600)] + [
        make_toxic_text(9000)
    ] * 600
    labels = [(n, int("zorqux" in text)) for n, text in enumerate(texts)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (10**6, 1)]
    return fit_toxicity(
        make_documents(spark, texts),
        spark.createDataFrame(labels + edge_case_labels, LABEL_COLUMNS),
        trees=6,
    )


def test_model_learns_insults_from_labels_and_generalizes_by_stem(spark, model):
    held_out = [
        make_toxic_text(2000),
        f"{prose(2002, 80)} zorquxed zorquxing",
        *(prose(n, 82) for n in range(3000, 3050)),
    ]
    scores = [
        row["score"]
        for row in collect_sorted(model.score(make_documents(spark, held_out)))
    ]
    assert min(scores[:2]) > 0.5 > max(scores[2:])


def test_lexicon_excludes_benign_words_from_duplicated_toxic_text(model):
    benign_words = {
        word.lower().strip(".")
        for word in split_words(make_toxic_text(9000))
        if "zorqux" not in word
    }
    assert not {
        word
        for word in benign_words
        if model.lexicon.get(word, 0) >= STRENGTH_THRESHOLDS[-1]
    }


def test_scores_edge_case_and_long_texts_without_shuffle(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, prose(1, 400_000)]).withColumns(
        {"score": lit("x"), "_raw": lit(3)}
    )
    scored = model.score(docs)
    rows = collect_sorted(scored.drop("text"))
    assert (
        all(0 <= row["score"] <= 1 and row["_raw"] == 3 for row in rows)
        and len(rows) == len(EDGE_CASE_TEXTS) + 1
    )
    assert rows[0]["score"] == rows[1]["score"] < 0.5
    assert (
        "Exchange" not in explain_plan(scored)
        and explain_plan(scored.filter("score < 0.5"), "simple").count("EvalPython")
        == 1
    )
    assert model.score(docs.limit(0)).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = make_documents(spark, [make_toxic_text(1), prose(2), None])
    for name, original in (("fitted", model), ("constant", ToxicityModel(0.25, {}))):
        original.save(spark, str(tmp_path / name))
        assert collect_sorted(
            ToxicityModel.load(spark, str(tmp_path / name)).score(docs)
        ) == collect_sorted(original.score(docs))


@pytest.mark.parametrize(
    "marks, constant", [([], 0.0), ([(4, 0), (5, None)], 0.0), ([(4, 1)], 1.0)]
)
def test_model_is_constant_when_a_class_is_missing(spark, marks, constant):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    fitted = fit_toxicity(docs, spark.createDataFrame(marks, LABEL_COLUMNS))
    assert set(collect_tuples(fitted.score(docs).select("score"))) == {(constant,)}


def test_fits_with_one_example_per_class(spark):
    docs = make_documents(spark, ["you stupid idiot", None])
    fitted = fit_toxicity(
        docs, spark.createDataFrame([(0, 1), (1, 0)], LABEL_COLUMNS), trees=2
    )
    assert [row["score"] > 0.5 for row in collect_sorted(fitted.score(docs))] == [
        True,
        False,
    ]


def test_features_detect_obfuscation_all_caps_and_targeted_insults():
    texts = [
        "you are an 1d10t",
        "an idiot " + "word " * 9 + "you",
        "S.T.U.P.I.D LOSER!! stuuuupid",
        "idiot",
        "you",
        "",
    ]
    features = {
        name: list(values)
        for name, values in dense_features(pa.array(texts), Lexicon({})).items()
    }
    assert features["listed_hits"] == [1, 1, 3, 1, 0, 0]
    assert features["obfuscated_hits"] == [1, 0, 2, 0, 0, 0]
    assert features["aimed_hits"] == [1, 0, 0, 0, 0, 0]
    assert features["densest_passage"] == [1, 1, 3, 1, 0, 0]
    assert (
        features["shouted_share"][2] == 2 / 3
        and features["exclamation_share"][2] == 1 / 3
    )
    assert all(values[-1] == 0 for values in features.values())
