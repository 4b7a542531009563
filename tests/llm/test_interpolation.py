import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emberlake.llm.interpolation import fit_mixture_weights, score_texts
from tests.llm.corpora import (
    documents,
    generate_near_duplicates,
    with_clashing_columns,
    split_words,
)


class ReferenceModel:
    """Reference implementation of deleted interpolation using n-gram dictionaries, without hashing or rounding."""

    def __init__(self, texts, order):
        self.order = order
        self.grams, self.contexts = self.count(texts)
        self.uniform = 1 / (sum(len(ngram) == 1 for ngram in self.grams) + 1)
        held_out = defaultdict(list)
        for text in texts:
            for bucket, estimates in self.estimates(text, *self.count([text])):
                held_out[bucket].append(estimates)
        self.weights = {
            key: fit_mixture_weights(np.array(rows), np.ones(len(rows)))
            for key, rows in held_out.items()
        }

    def events(self, text):
        tokens = [0] * self.order + split_words(text, lower=True) + [1]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(self.order)]
            for i in range(self.order, len(tokens))
        ]

    def count(self, texts):
        ngrams = [
            ngram for text in texts for event in self.events(text) for ngram in event
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def estimates(self, text, held_out_ngrams, held_out_contexts):
        for event in self.events(text):
            counts = [
                (
                    self.grams[g] - held_out_ngrams[g],
                    self.contexts[g[:-1]] - held_out_contexts[g[:-1]],
                )
                for g in event
            ]
            observed = [
                (count, context_count)
                for count, context_count in counts
                if context_count
            ]
            bucket = (
                len(observed),
                observed[-1][1].bit_length() if len(observed) > 1 else 0,
            )
            yield bucket, [
                self.uniform,
                *(count / context_count for count, context_count in observed),
            ]

    def score(self, text):
        estimates = self.estimates(text, Counter(), Counter())
        return sum(
            math.log10(np.average(probs, weights=self.weights.get(bucket)))
            for bucket, probs in estimates
        )


@pytest.mark.parametrize("order", [1, 3])
@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_model_across_blocks(spark, order):
    rows = generate_near_duplicates(seed=order)
    model = ReferenceModel([text for doc_id, text in rows if doc_id % 3], order)
    actual = score_texts(
        documents(spark, rows), col("doc_id") % 3 != 0, order, block_bytes=4000
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = dict(rows)[row.doc_id]
        counts = [model.grams[event[0]] for event in model.events(text)]
        assert row[1:5] == (
            row.doc_id % 3 == 0,
            len(counts),
            sum(map(bool, counts)),
            model.contexts[()],
        )
        base_score = sum(
            math.log10((count + 1) / (model.contexts[()] + 1 / model.uniform))
            for count in counts
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(model.score(text), rel=0.01)


def test_expectation_maximization_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert fit_mixture_weights(
        components, 1e6 * components @ [0.25, 0.75]
    ) == pytest.approx([0.25, 0.75], abs=1e-3)


def test_learns_word_order_and_scores_long_texts_without_truncation(spark):
    rng = random.Random(3)
    walks = [
        np.cumsum(rng.choices([1, 2], k=length)) % 50
        for length in [60] * 100 + [100_000]
    ]
    texts = [
        " ".join(map(str, walk))
        for walk in [*walks, rng.sample(list(walks[-1]), 100_000)]
    ]
    held_out_df = score_texts(
        documents(spark, enumerate(texts)), col("doc_id") < 100
    ).filter("held_out")
    original, shuffled = held_out_df.orderBy("doc_id").collect()
    assert original.n_tokens == 100_001 and original.base_score == pytest.approx(
        shuffled.base_score
    )
    assert original.perplexity < 2.3 and shuffled.perplexity > 50


def test_text_probabilities_sum_to_one(spark):
    training_rows = [(-1, text) for text in ["", "", "a", "a", "a a"] * 40]
    # "?" represents any out-of-vocabulary word. Longer texts have negligible probability.
    texts = [
        " ".join("a?"[n >> i & 1] for i in range(size))
        for size in range(11)
        for n in range(2**size)
    ]
    scores_df = score_texts(
        documents(spark, [*training_rows, *enumerate(texts)]), col("doc_id") < 0
    )
    assert scores_df.filter("held_out").agg(F.sum(F.pow(10, "score"))).first()[
        0
    ] == pytest.approx(1, abs=1e-3)


def test_scores_are_zero_without_training_data(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (2, None), (None, "c")]),
        "score",
        "tag",
    )
    actual = sorted(score_texts(docs_df, lit(None).cast("boolean")).collect())
    assert actual == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(True)).collect() == []
