import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emberlake.llm.bm25 import TextIndex, WandIndex, build_text_index, invert
from tests.llm.corpora import (
    documents,
    generate_near_duplicates,
    random_words,
    with_clashing_columns,
    split_words,
)

QUERY_SCHEMA = "query_id long, text string"


def hits_by_brute_force(rows, queries, k=10, k1=1.2, b=0.75):
    term_freqs = [
        (doc_id, Counter(split_words(text, lower=True))) for doc_id, text in rows
    ]
    doc_freqs = Counter(word for _, tf in term_freqs for word in tf)
    avg_doc_len = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def score(terms, tf):
        length_norm = k1 * (1 - b + b * tf.total() / avg_doc_len)
        idfs = {
            word: math.log(
                1 + (len(term_freqs) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            for word in terms
        }
        return math.fsum(
            idf * tf[word] * (k1 + 1) / (tf[word] + length_norm)
            for word, idf in idfs.items()
        )

    hits = []
    for query_id, text in sorted(queries):
        terms = set(split_words(text, lower=True))
        scores = [
            (-round(score(terms & tf.keys(), tf), 9), doc_id)
            for doc_id, tf in term_freqs
            if terms & tf.keys()
        ]
        for rank, (neg_score, doc_id) in enumerate(sorted(scores)[:k], 1):
            hits.append(
                (query_id, rank, doc_id, pytest.approx(-neg_score, rel=1e-8, abs=1e-8))
            )
    return hits


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    rows = generate_near_duplicates(seed=0, count=150) + [
        (doc_id, "W1 w2 w5 w40") for doc_id in range(10_000, 10_300)
    ]
    rows += [*rows[20:40], (20_000, " ".join([*random_words(rng, 100_000), "last"]))]
    docs_df = with_clashing_columns(
        documents(spark, [*rng.sample(rows, len(rows)), (None, "w1")]),
        "segment",
        "term",
    )
    return rows, build_text_index(docs_df, shard_words=50_000, segment_bytes=8000)


@pytest.mark.parametrize("k, k1, b", [(10, 1.2, 0.75), (1, 2.0, 0.3), (150, 0.5, 1.0)])
@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_across_shards_and_segments(spark, corpus, k, k1, b):
    (rows, index), rng = corpus, random.Random(k)
    texts = [text for _, text in rows[:8] + rows[::50]] + [
        "LAST",
        "unknown",
        "w2 w2 unknown",
        rows[-1][1],
    ]
    queries = list(
        enumerate(texts + [" ".join(random_words(rng, 3)) for _ in range(20)])
    )
    hits_df = index.search(
        documents(spark, [*queries, *queries[:12], (None, "w1")], QUERY_SCHEMA),
        k,
        k1,
        b,
    )
    assert index.n_shards == 3 and sorted(hits_df.collect()) == hits_by_brute_force(
        rows, queries, k, k1, b
    )


@pytest.mark.usefixtures("as_if_large")
def test_query_partitioning_does_not_change_hits(spark, corpus):
    rows, index = corpus
    queries = [(query_id, f"w{query_id} w{2 * query_id}") for query_id in range(1, 31)]
    hits_df = index.search(documents(spark, queries, QUERY_SCHEMA), lane_words=20)
    assert sorted(hits_df.collect()) == hits_by_brute_force(rows, queries)


def test_pruning_skips_most_postings_without_losing_hits():
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, rng.randrange(20, 200), 3000)) for _ in range(3000)
    ]
    segment = invert(pa.record_batch({"doc_id": list(range(3000)), "text": texts}))
    term_ids = np.argsort(-segment.list_sizes)[[0, 1, 2, 5, 900, 1000]]
    weights = 2.0**34 * np.log(3001 / segment.list_sizes[term_ids])
    full, pruned = (WandIndex([segment], 1.2, 0.75, 110) for _ in range(2))
    full_ranking = full.top(term_ids, weights, k=3000)
    top_hits = pruned.top(term_ids, weights, k=10)
    assert [values.tolist() for values in top_hits] == [
        values[:10].tolist() for values in full_ranking
    ]
    assert pruned.postings_read < full.postings_read / 20


@pytest.mark.parametrize("k1, b", [(1.2, 0.75), (0.0, 0.5), (3.0, 1.0), (1.0, 0.0)])
@pytest.mark.parametrize("seed", range(5))
def test_pruned_top_k_matches_full_ranking(seed, k1, b):
    rng = random.Random(seed)
    texts = [
        " ".join(random_words(rng, rng.choice([0, 1, 5, 40, 300]), 400))
        for _ in range(300)
    ]
    texts += [*texts[:5] * 30, "w1 " * 70_000]
    docs = pa.record_batch(
        {"doc_id": rng.sample(range(10**6), len(texts)), "text": texts}
    )
    shard = WandIndex(
        [invert(docs[start : start + 70]) for start in range(0, len(texts), 70)],
        k1,
        b,
        100,
    )
    for _ in range(30):
        term_ids = np.array(
            rng.sample(range(len(shard.terms)), rng.choice([1, 3, 30, 200]))
        )
        weights = np.sort(
            [
                rng.choice([1, 2**20, 2**34, 2**34]) * rng.uniform(0.1, 9)
                for _ in term_ids
            ]
        )
        k = rng.choice([1, 3, 40])
        full_ranking = shard.top(term_ids, weights, k=len(texts) + 1)
        assert np.array_equal(
            shard.top(term_ids, weights, k), np.array(full_ranking)[:, :k]
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_index_without_terms_returns_no_hits(spark, rows):
    assert (
        build_text_index(documents(spark, rows))
        .search(documents(spark, [(1, "a")], QUERY_SCHEMA))
        .collect()
        == []
    )


def test_save_and_load_preserves_hits_for_populated_and_empty_indexes(
    spark, corpus, tmp_path
):
    (rows, index), queries = corpus, [(1, "w7 w30"), (2, "last")]
    index.save(f"{tmp_path}/full")
    build_text_index(documents(spark, [])).save(f"{tmp_path}/empty")
    queries_df = documents(spark, queries, QUERY_SCHEMA)
    full_hits, empty_hits = (
        TextIndex.load(spark, f"{tmp_path}/{name}").search(queries_df).collect()
        for name in ("full", "empty")
    )
    assert sorted(full_hits) == hits_by_brute_force(rows, queries) and empty_hits == []
