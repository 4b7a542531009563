import numpy as np
import pytest

from emberlake.llm.neighbours import (
    VectorIndex,
    beam_search,
    build_graph,
    build_vector_index,
    robust_prune,
)
from tests.llm.corpora import documents, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def nearest_by_brute_force(
    vectors: np.ndarray, query_id: int, k: int = 10
) -> list[int]:
    ranked_ids = np.argsort(
        np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
    )
    return [vec_id for vec_id in ranked_ids[: k + 1] if vec_id != query_id][:k]


@pytest.mark.usefixtures("as_if_large")
def test_recall_across_shards_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_vector_index(vectors_df, degree=16, beam=32, shard_rows=1000)
    hits = (
        index.search(vectors_df.filter("vec_id % 50 = 0"), beam=32, skip_own=True)
        .orderBy("rank")
        .collect()
    )
    n_recalled = 0
    for query_id in range(0, 3000, 50):
        query_hits = [hit for hit in hits if hit.query_id == query_id]
        ids = [hit.vec_id for hit in query_hits]
        expected = nearest_by_brute_force(vectors, query_id)
        assert [
            hit.rank
            for hit in sorted(query_hits, key=lambda hit: (hit.score, hit.vec_id))
        ] == list(range(1, 11))
        assert [hit.score for hit in query_hits] == pytest.approx(
            np.linalg.norm(vectors[ids] - vectors[query_id], axis=1)
        )
        assert query_id % 3 or ids == expected
        n_recalled += len(set(ids) & set(expected))
    assert index.n_shards == 3 and n_recalled >= 0.95 * 600


def test_query_partitioning_does_not_change_hits(spark):
    vectors_df = documents(
        spark, enumerate(np.random.default_rng(2).normal(size=(90, 4)).tolist()), SCHEMA
    )
    index = build_vector_index(vectors_df, shard_rows=45)
    hits = sorted(index.search(vectors_df).collect())
    assert (
        len(hits) == 900
        and sorted(index.search(vectors_df, lane_rows=30).collect()) == hits
    )


def test_search_reaches_all_well_separated_clusters():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(30, 32)), 50, axis=0) + 0.01 * rng.normal(
        size=(1500, 32)
    )
    edges, entry_points = build_graph(points, degree=16, width=32, alpha=1.2, rng=rng)
    actual = beam_search(points, edges, entry_points, points[::10], width=32)[:, :11]
    expected = [
        nearest_by_brute_force(points, query_id) for query_id in range(0, 1500, 10)
    ]
    assert (
        np.mean(
            [len(set(beam) & set(nearest)) for beam, nearest in zip(actual, expected)]
        )
        >= 9.5
    )


@pytest.mark.parametrize(
    "scale, centre, outlier",
    [(1e-100, 0, 1), (1e100, 0, 1), (1, 1e10, 1), (1, 0, 1e60)],
)
def test_recall_does_not_depend_on_magnitudes(scale, centre, outlier):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1000, 16)) * scale + centre
    points[1] *= outlier
    edges, entry_points = build_graph(points, degree=16, width=32, alpha=1.2, rng=rng)
    actual = beam_search(points, edges, entry_points, points[::10], width=32)[:, :11]
    expected = [
        nearest_by_brute_force(points, query_id) for query_id in range(0, 1000, 10)
    ]
    assert (
        np.mean(
            [len(set(beam) & set(nearest)) for beam, nearest in zip(actual, expected)]
        )
        >= 9.7
    )


@pytest.mark.parametrize("alpha, edges", [(1.0, [1, 3, -1, -1]), (1.2, [1, 3, 4, -1])])
def test_pruning_keeps_diverse_edges_and_higher_alpha_adds_long_edges(alpha, edges):
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [10, 0]], float)
    assert robust_prune(
        points, np.array([0]), np.array([[4, 0, 2, 1, 1, 3, -1]]), 4, alpha
    ).tolist() == [edges]


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0]),
        (5, [4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows += [*enumerate(invalid_vectors, 6), (None, [1.0, 0.0])]
    vectors_df = with_clashing_columns(
        documents(spark, rows, SCHEMA), "vector", "shard", "score"
    )
    assert sorted(
        build_vector_index(vectors_df)
        .search(vectors_df.filter("vec_id <> 3"), skip_own=True)
        .collect()
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (4, 1, 5, 3.0),
        (5, 1, 4, 3.0),
    ]


def test_empty_index_returns_no_hits(spark):
    queries = documents(spark, [(1, [1.0])], SCHEMA)
    assert build_vector_index(queries.limit(0)).search(queries).collect() == []


@pytest.mark.parametrize("count", [0, 60])
def test_saved_index_returns_same_hits(spark, tmp_path, count):
    vectors_df = documents(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(count, 4)).tolist()),
        SCHEMA,
    )
    index = build_vector_index(vectors_df, shard_rows=20)
    index.save(f"{tmp_path}/index")
    hits = sorted(
        VectorIndex.load(spark, f"{tmp_path}/index").search(vectors_df).collect()
    )
    assert len(hits) == 10 * count and hits == sorted(
        index.search(vectors_df).collect()
    )
