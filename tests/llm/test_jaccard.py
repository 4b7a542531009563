import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberlake.llm import jaccard
from emberlake.llm.jaccard import (
    drop_near_duplicates,
    prefix_signatures,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    mutate_words,
    generate_near_duplicates,
    random_words,
    with_clashing_columns,
    split_words,
)


def classes_by_brute_force(rows, width, threshold):
    min_similarity = Fraction(str(threshold))
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    neighbors = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and x and len(x & y) >= min_similarity * len(x | y)
        ]
        for a, x in shingles.items()
    }
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbors[doc_id]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    )


def collect_similarity_classes(docs_df, *args, **kwargs):
    return sorted(
        map(
            tuple,
            cluster_near_duplicates(docs_df, *args, **kwargs)
            .drop("text_hash")
            .collect(),
        )
    )


@pytest.mark.parametrize(
    "width, threshold, class_limits",
    [(3, 0.9, (8, 256)), (5, 0.8, (2, 4)), (1, 0.5, (0, 0)), (2, 1.0, ())],
)
def test_matches_brute_force_across_blocks_and_tiles(
    spark, width, threshold, class_limits
):
    rows = generate_near_duplicates(seed=width, count=40, vocabulary=60)
    actual = collect_similarity_classes(
        documents(spark, rows),
        width,
        threshold,
        class_limits=class_limits,
        tile_rows=4,
        block_bytes=4000,
    )
    assert actual == classes_by_brute_force(rows, width, threshold)


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_pairs_in_large_near_duplicate_cluster(spark):
    rng = random.Random(1)
    base = random_words(rng, 100)
    variants = [mutate_words(rng, base, rng.randrange(8)) for _ in range(300)] + [
        [*base, f"id{n}"] for n in range(100)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(variants)]
    expected = classes_by_brute_force(rows, 3, 0.9)
    assert (
        collect_similarity_classes(documents(spark, rows), 3, 0.9, tile_rows=32)
        == expected
    )
    assert collect_similarity_classes(
        documents(spark, rows), 3, 0.9, count_links=False, tile_rows=32
    ) == [row[:3] for row in expected]


def test_verification_cost_is_linear_in_near_duplicate_count(spark, monkeypatch):
    def verify_spy(candidates_df, *args):
        candidate_counts.append(
            candidates_df.agg(F.sum(F.size("meetings"))).first()[0] or 0
        )
        return original_verify(candidates_df, *args)

    rng = random.Random(1)
    base = [f"word{n}" for n in range(400)]
    candidate_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    # Each variant is a near duplicate of the original, but rarely of another variant.
    rows = [
        (doc_id, " ".join(mutate_words(rng, base, 7 * (doc_id != 700))))
        for doc_id in range(1500)
    ]
    assert {
        row[2]
        for row in collect_similarity_classes(
            documents(spark, rows), count_links=False, tile_rows=25
        )
    } == {0}
    assert sum(candidate_counts) < 12 * len(rows)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.sampled_from(["1/3", "1/2", "4/5", "9/10", "1"]),
    st.integers(1, 4),
    st.integers(),
)
def test_sets_at_similarity_threshold_share_a_signature(
    n_common, threshold, max_arity, seed
):
    rng = random.Random(seed)
    min_similarity = Fraction(threshold)
    union = sorted(
        (rng.randint(1, max_arity), rng.getrandbits(64))
        for _ in range(int(n_common / min_similarity))
    )
    # In the worst case, the sets differ in their rarest shingles.
    sym_diff = rng.sample(
        union[: rng.randint(len(union) - n_common, len(union))], len(union) - n_common
    )
    split = rng.randint(0, len(sym_diff))
    small, large = sorted(
        (
            [item for item in union if item not in excluded]
            for excluded in (sym_diff[:split], sym_diff[split:])
        ),
        key=len,
    )

    def get_signatures(items):
        arities, shingles = zip(*items)
        return list(
            prefix_signatures(shingles, arities, len(items), min_similarity, max_arity)
        )

    indexed = {
        signature for signature, _, is_indexed in get_signatures(small) if is_indexed
    }
    assert any(
        signature in indexed and max_size >= len(small)
        for signature, max_size, _ in get_signatures(large)
    )


def test_signature_count_is_linear_in_set_size_for_frequent_shingles():
    rng, size = random.Random(2), 50_000
    shingles = [rng.getrandbits(64) for _ in range(size)]
    assert (
        sum(1 for _ in prefix_signatures(shingles, [3] * size, size, Fraction(4, 5), 3))
        < size
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(60_000)]
    texts = ["a b c d e f g h i", "A B C D E F G H I J", "a b c d e f g h"]
    texts += [" ".join(part) for part in (words, words[5000:], words[:50_000])]
    assert collect_similarity_classes(documents(spark, enumerate(texts)), 1, 0.9) == [
        (0, 9, 0, 1),
        (1, 10, 0, 1),
        (2, 8, 2, 0),
        (3, 60_000, 3, 1),
        (4, 55_000, 3, 1),
        (5, 50_000, 5, 0),
    ]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "c"),
        (3, "A  b"),
        (1, "c"),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "d"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "component_id", "node")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "c"),
        (2, "a b"),
        (4, None),
        (5, ""),
        (6, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_similarity_classes(documents(spark, [])) == []
