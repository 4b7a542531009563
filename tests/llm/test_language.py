"""Tests for language identification, using synthetic languages built from a few syllables each."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from emberlake.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    viterbi,
)
from tests.llm.corpora import documents, with_clashing_columns

SYLLABLES = {
    "north": ["sk", "al", "ur", "ö", "en", "th"],
    "south": ["la", "mi", "zo", "ña", "en", "al"],
    "east": ["да", "ни", "ко", "ст"],
    "isles": ["山", "川", "の", "は"],
}
SCHEMA = "doc_id long, text string, lang string"


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(3, 5)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(lang, 80, seed), lang)
        for seed, lang in enumerate([*SYLLABLES] * 30 + ["north"], 100)
    ]
    rows += [
        (1, None, "north"),
        (2, "", "north"),
        (3, generate_text("east", 500), None),
        (None, "sköal", "north"),
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, rows, SCHEMA), "language"),
        sample_per_language=20,
    )


def predict_languages(spark, model, texts):
    docs = with_clashing_columns(
        documents(spark, enumerate(texts)), "found", "lang_pred"
    )
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [(row.text, row.found) for row in predictions] == [
        (text, "extra") for text in texts
    ]
    return [
        (
            row.lang_pred,
            round(row.lang_score, 1),
            [tuple(span) for span in row.lang_spans],
        )
        for row in predictions
    ]


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_finds_highest_scoring_path(penalty):
    def score_path(scores, labels):
        return scores[labels, range(len(labels))].sum() - penalty * sum(
            a != b for a, b in pairwise(labels)
        )

    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 7, 40)
    scores = rng.normal(size=(3, lengths.sum()))
    scores[0, ::5] = -np.inf
    predicted = viterbi(scores, lengths, penalty)
    boundaries = np.cumsum(lengths)[:-1]
    for doc_scores, labels in zip(
        np.split(scores, boundaries, axis=1), np.split(predicted, boundaries)
    ):
        best_score = max(
            score_path(doc_scores, list(path))
            for path in product(range(3), repeat=len(labels))
        )
        assert score_path(doc_scores, labels) == pytest.approx(best_score)


def test_splits_mixed_language_texts_into_spans_but_not_at_loanwords(spark, model):
    texts = [
        f"{generate_text('north', 30)}\n{generate_text('south', 20)} {generate_text('north', 50)}",
        f"{generate_text('south', 20)} sköthur {generate_text('south', 20)}".upper(),
        f"{generate_text('north', 20)} дако {generate_text('north', 20)}",
        generate_text("isles", 30).replace(" ", ""),
        f"{generate_text('south', 20_000)} {generate_text('east', 30_000)}",
    ]
    assert predict_languages(spark, model, texts) == [
        ("north", 0.8, [(0, 30, "north"), (30, 50, "south"), (50, 100, "north")]),
        ("south", 1.0, [(0, 41, "south")]),
        ("north", 1.0, [(0, 20, "north"), (20, 21, "east"), (21, 41, "north")]),
        ("isles", 1.0, [(0, 1, "isles")]),
        ("east", 0.6, [(0, 20_000, "south"), (20_000, 50_000, "east")]),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_non_alphabetic_texts_and_unknown_scripts(spark, model):
    non_alphabetic = [None, "", " \n", "12 + 3", "😀 ² \x00", None]
    assert predict_languages(spark, model, [*non_alphabetic, "αβγ δε"]) == [
        ("und", 0, [])
    ] * 6 + [("north", 0, [(0, 2, "north")])]
    assert predict_languages(spark, model, []) == []


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    assert (
        predict_languages(
            spark, fit_language_model(documents(spark, [], SCHEMA)), ["words", None]
        )
        == [("und", 0, [])] * 2
    )


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            spark.range(1000).selectExpr(
                "id AS doc_id", "'a' AS text", "string(id) AS lang"
            )
        )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    texts = [
        None,
        f"{generate_text('south', 30)} {generate_text('east', 20)}",
        generate_text("isles", 5),
    ]
    model_dir = f"{tmp_path}/model"
    model.save(spark, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, model_dir)
    assert predict_languages(
        spark, LanguageModel.load(spark, model_dir), texts
    ) == predict_languages(spark, model, texts)
