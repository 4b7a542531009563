"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
Mixture weights are bucketed by the length of the longest context seen in training and the log2 of its frequency.
They are fitted by expectation-maximisation on leave-one-out counts: each training document in turn is removed from the
counts and predicted from the rest. No n-grams are pruned, and only the weights are collected to the driver.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from emberlake.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    parent_indices,
    sums,
    hash_with_row,
)
from emberlake.llm.ngrams import Block, Corpus, Occurrences
from emberlake.llm.words import CHUNK_BYTES
from emberlake.scratch import Scratch, materialize

MAX_ORDER = 5
# Sentinel hashes for the start and end of a text, and an odd multiplier that makes n-gram hashes order-sensitive.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
_BASE = np.uint64(0xD1342543DE82EF95)
_BUCKETS_PER_ORDER = 64
# Held-out tokens are grouped by their estimates, each quantised to one byte to keep the number of groups small.
_LEVELS_PER_OCTAVE, _ZERO_LEVEL = 4, 255
_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
             base_score double, score double"""


def score_texts(
    docs: DataFrame, train: Column, order: int = 3, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Train on the documents where ``train`` is true, then score every document.

    Tokens are the words, with A-Z lowercased, plus an end token. Returns for each row ``doc_id``, ``held_out`` (not
    used for training), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one unigram model), ``score`` (log10 probability under this model) and ``perplexity``.

    A null or empty text has only the end token, and a null ``train`` is treated as false. With no training documents,
    every score is 0. Duplicate rows are counted and scored separately. Rows with a null ``doc_id`` are dropped, and
    other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    with Scratch(docs.sparkSession, "interpolation") as scratch:
        corpus = Corpus(
            docs,
            scratch,
            tag=coalesce(train, lit(False)),
            lower=True,
            block_bytes=block_bytes,
        )
        # The highest order has the largest shuffle, so run it first, before other results take up storage.
        counts = [
            corpus.total(partial(_extract_ngrams, n=n), count=np.add)
            for n in range(order, 0, -1)
        ][::-1]
        n_train, n_distinct = counts[0].overall()
        held_out = corpus.map(
            partial(_held_out_counts, n_train=n_train),
            "cell long, tokens long",
            *counts,
        )
        held_out = scratch.keep(
            held_out.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
        )
        weights = _fit_bucket_weights(held_out, order, uniform=1 / (n_distinct + 1))
        score_fn = partial(
            _score_block, n_train=n_train, n_distinct=n_distinct, weights=weights
        )
        scored = materialize(corpus.map(score_fn, _SCORES_SCHEMA, *counts))
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def fit_mixture_weights(
    estimates: np.ndarray, token_counts: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit mixture weights to held-out tokens by EM, given a row of component estimates for each token count.

    Each component gets a pseudocount of one, so a small sample cannot drive its weight to zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    delta = np.inf
    while delta > tolerance:
        soft_counts = weights * ((token_counts / (estimates @ weights)) @ estimates) + 1
        delta = np.abs(soft_counts / soft_counts.sum() - weights).max()
        weights = soft_counts / soft_counts.sum()
    return weights


def _extract_ngrams(block: Block, n: int) -> Occurrences:
    """Hash the n-gram ending at each token, with a count of 1 in training documents and 0 otherwise."""
    keys = tokens = np.insert(block.words, block.bounds[1:], _END)
    for _ in range(n - 1):
        keys = splitmix64(_lag(keys, block.lengths + 1, _START) * _BASE + tokens)
    return {"key": keys, "count": np.repeat(block.tags, block.lengths + 1)}


def _lag(values: np.ndarray, lengths: np.ndarray, fill_value) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[lengths_to_bounds(lengths)[:-1]] = fill_value
    return shifted


def _compute_ml_estimates(
    counts: list[np.ndarray], lengths: np.ndarray, n_train
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order (0 for an unseen context).

    A token's context is the n-gram ending one token earlier. The start-of-text context reuses the end token's count,
    since every text has one of each.
    """
    doc_counts = counts[0][lengths_to_bounds(lengths)[1:] - 1]
    buckets = np.zeros(len(counts[0]), np.int64)
    estimates = [counts[0] / np.maximum(n_train, 1)]
    for context_len, (lower_order, higher_order) in enumerate(
        zip(counts, counts[1:]), 1
    ):
        context_counts = _lag(lower_order, lengths, doc_counts)
        estimates.append(higher_order / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            context_len * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
    return buckets, estimates


def _held_out_counts(block: Block, *ngrams: Occurrences, n_train: int) -> pa.Table:
    """Count training tokens by ``cell``, a key that packs their leave-one-document-out bucket and estimates."""
    is_train = np.repeat(block.tags > 0, block.lengths + 1)
    lengths = block.lengths[block.tags > 0] + 1
    rows = parent_indices(lengths)
    leave_one_out_counts = []
    for occurrences in ngrams:
        codes, _ = pd.factorize(hash_with_row(occurrences["key"][is_train], rows))
        leave_one_out_counts.append(
            occurrences["count"][is_train] - np.bincount(codes)[codes]
        )
    cells, estimates = _compute_ml_estimates(
        leave_one_out_counts, lengths, n_train - lengths[rows]
    )
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            level = np.rint(-_LEVELS_PER_OCTAVE * np.log2(estimate, dtype=np.float32))
        cells = cells << 8 | level.clip(0, _ZERO_LEVEL).astype(np.int64)
    cells, token_counts = np.unique(cells, return_counts=True)
    return pa.table({"cell": cells, "tokens": token_counts})


def _fit_bucket_weights(held_out: DataFrame, order: int, uniform: float) -> np.ndarray:
    """Fit one row of weights per bucket: the uniform component, then each order. Unseen buckets get equal weights."""

    def count_components(bucket: int) -> int:
        return bucket // _BUCKETS_PER_ORDER + 2

    def fit_bucket(key: tuple, counts: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        counts = counts.sort_by("cell")
        levels = counts["cell"].to_numpy()[:, None] >> 8 * np.arange(order)[::-1] & 255
        estimates = np.where(
            levels < _ZERO_LEVEL, np.exp2(-levels / _LEVELS_PER_OCTAVE), 0
        )
        estimates = np.insert(estimates, 0, uniform, axis=1)[
            :, : count_components(bucket)
        ]
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [
                    fit_mixture_weights(estimates, counts["tokens"].to_numpy())
                ],
            }
        )

    by_bucket = held_out.withColumn("bucket", shiftright("cell", 8 * order)).groupBy(
        "bucket"
    )
    fitted_weights = dict(
        by_bucket.applyInArrow(
            fit_bucket, "bucket long, weights array<double>"
        ).collect()
    )
    weights = np.zeros((order * _BUCKETS_PER_ORDER, order + 1))
    for bucket, row in enumerate(weights):
        row[: count_components(bucket)] = fitted_weights.get(
            bucket, 1 / count_components(bucket)
        )
    return weights


def _score_block(
    block: Block,
    *ngrams: Occurrences,
    n_train: int,
    n_distinct: int,
    weights: np.ndarray,
) -> pa.Table:
    counts = [occurrences["count"] for occurrences in ngrams]
    lengths = block.lengths + 1
    buckets, estimates = _compute_ml_estimates(counts, lengths, n_train)
    probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, [1 / (n_distinct + 1), *estimates])
    )
    bounds = lengths_to_bounds(lengths)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.tags == 0,
            "n_tokens": lengths,
            "n_known": sums(counts[0] > 0, bounds),
            "train_tokens": np.full(len(lengths), n_train),
            "base_score": sums(
                np.log10((counts[0] + 1) / (n_train + n_distinct + 1)), bounds
            ),
            "score": (
                sums(np.log10(probs), bounds) if n_train else np.zeros(len(lengths))
            ),
        }
    )
