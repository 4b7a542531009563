"""Tests for toxicity scoring, using synthetic texts with "grimbl…" and "snarf" as placeholder insults."""

import random

import numpy as np
import pytest

from emberlake.llm import gru, toxicity
from emberlake.llm.toxicity import (
    WINDOW,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
    split_into_windows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_labelled_text(rng: random.Random, toxic: bool) -> str:
    words = random_words(rng, rng.randrange(10, 150))
    for _ in range(rng.randint(1, 3) * toxic):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["snarf", f"grimbl{rng.choice('aeiou')}"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows = [(doc_id, generate_labelled_text(rng, toxic)) for doc_id, toxic in labels]
    rows += [*rows[:9], (400, None), (401, "!"), (402, "unlabelled"), (None, "no id")]
    labels += [*labels[:9], (400, 1), (401, 1), (402, None), (None, 1), (999, 1)]
    docs, labels = with_clashing_columns(
        documents(spark, rows), "toxic", "bytes"
    ), documents(spark, labels, LABEL_SCHEMA)
    return fit_toxicity_model(docs, with_clashing_columns(labels, "text"), steps=80)


def score_texts(spark, model, texts):
    docs = with_clashing_columns(
        documents(spark, enumerate(texts)), "found", "toxicity"
    )
    return (
        score_toxicity(docs, model)
        .orderBy("doc_id")
        .select("toxicity", "toxic_word")
        .collect()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in gru.init_weights(rng, 3, 4).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([0.7, -1.3])
    weight_grads, input_grads = gru.ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_windows_overlap_and_cover_every_word():
    lengths = np.arange(400)
    row_indices, starts = split_into_windows(lengths)
    assert 0 not in row_indices
    for length in lengths[1:]:
        row_starts = starts[row_indices == length]
        assert (
            row_starts[0] == 0
            and row_starts[-1] == max(length - WINDOW, 0)
            and all(0 < stride < WINDOW for stride in np.diff(row_starts))
        )


@pytest.mark.usefixtures("as_if_large")
def test_classifies_unseen_texts_accurately(spark, model):
    rng = random.Random(1)
    labels = [i % 2 == 0 for i in range(200)]
    predictions = score_texts(
        spark, model, [generate_labelled_text(rng, toxic) for toxic in labels]
    )
    assert (
        sum((row.toxicity >= 0.3) == toxic for row, toxic in zip(predictions, labels))
        >= 196
    )


def test_detects_insults_and_unseen_variants_anywhere_in_long_text(spark, model):
    clean_text = " ".join(random_words(random.Random(2), 60_000))
    texts = [
        clean_text,
        f"{clean_text} “SNARF”!",
        f"Snarf, {clean_text}",
        f"{clean_text} grimblesque {clean_text}",
    ]
    clean_row, *toxic_rows = score_texts(spark, model, texts)
    assert clean_row.toxicity < 0.3 <= min(row.toxicity for row in toxic_rows)


def test_scores_edge_case_texts_consistently(spark, model):
    predictions = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert predictions[:3] == [(0, None)] * 3 and predictions[3].toxic_word == "one"
    assert all(0 <= row.toxicity < 0.3 for row in predictions)
    for first, second in zip(predictions, predictions[len(EDGE_CASE_TEXTS) :]):
        assert first.toxicity == pytest.approx(second.toxicity, abs=1e-6)
    assert score_texts(spark, model, []) == []


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "_train",
        lambda texts, labels, *_: list(zip(texts.to_pylist(), labels)),
    )
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "repeat(lpad(id, 5, '0'), if(id % 2 = 0, 1, 10)) AS text"
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    sample = fit_toxicity_model(docs, labels, sample_per_class=30, sample_bytes=1000)
    assert [label for _, label in sample] == [0] * 30 + [1] * 10
    assert (
        fit_toxicity_model(
            docs.repartition(3), labels, sample_per_class=30, sample_bytes=1000
        )
        == sample
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.01), ([(0, 1), (1, 1), (2, 1)], 0.7525)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id, _ in labels])
    predictions = score_texts(
        spark,
        fit_toxicity_model(docs, documents(spark, labels, LABEL_SCHEMA)),
        ["some words", "others"],
    )
    assert [row.toxicity for row in predictions] == pytest.approx([score] * 2, rel=1e-5)


def test_saved_model_returns_same_scores(spark, model, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "w1 w2 grimbly w3",
        generate_labelled_text(random.Random(1), toxic=True),
    ]
    model.save(spark, f"{tmp_path}/model")
    assert score_texts(
        spark, ToxicityModel.load(spark, f"{tmp_path}/model"), texts
    ) == score_texts(spark, model, texts)
