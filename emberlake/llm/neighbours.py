"""Approximate nearest neighbour search on robust-pruned graphs (Vamana: Subramanya et al., NeurIPS 2019).

Vectors are hash-partitioned by id into shards of bounded size, so dense regions and duplicate vectors cause no skew.
Each shard gets a directed graph: a greedy search finds each vector's candidate neighbours, and pruning drops
candidates that are close to an already selected neighbour. Queries run a beam search in every shard.
Distances are Euclidean. Edges are chosen in single precision; queries use double precision on the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, size, xxhash64

from emberlake.llm.arrays import (
    LARGE_ROW_WRITE_OPTIONS,
    ArrayRow,
    lengths_to_bounds,
    concat_ranges,
)
from emberlake.llm.frames import nest_rows, deduplicate_by_key, unnest_rows
from emberlake.llm.shards import top_k_hits, merged, search_shards, count_shards
from emberlake.scratch import Scratch, materialize

_NO_NODE, _VACANT = -1, np.iinfo(np.int64).max
# Random cycles through all nodes are never pruned, so every node stays reachable, even across distant clusters.
_CYCLES, _ENTRY_POINTS = 3, 64
_TURNS_PER_PASS = 3
_EXPANDED_PER_STEP = 4
_AT_ONCE = 128


class Graph(ArrayRow):
    """A shard's graph. Nodes are distinct ``vectors``, each with ``edges``, sorted ``ids`` and an id count, ``copies``."""

    FIELDS = {
        "ids": np.int64,
        "copies": np.int64,
        "vectors": np.float64,
        "edges": np.int32,
        "entries": np.int32,
    }


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index, stored as one row per graph with its ``shard`` id."""

    graphs: DataFrame
    n_shards: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 128,
        skip_own: bool = False,
        lane_rows: int = 8192,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of ``queries``, which have the same schema as the indexed rows.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the distance as ``score``; ties go to the smaller id.
        A wider ``beam`` improves recall. ``skip_own`` excludes each query's own ``vec_id``. Invalid queries return
        no rows, and queries are deduplicated by id. Each task searches one shard for about ``lane_rows`` queries;
        this setting affects performance only, never the result.
        """
        if min(k, lane_rows) < 1:
            raise ValueError("k and lane_rows must be at least 1")
        queries = materialize(
            unnest_rows(
                deduplicate_by_key(
                    nest_rows(_filter_valid_vectors(queries), vec_id=col("vec_id")),
                    "vec_id",
                )
            )
        )
        n_query_partitions = max(1, -(-queries.count() // lane_rows))
        search = partial(_search_graphs, k=k, width=max(beam, k + 1), skip_own=skip_own)
        schema = "query_id long, vec_id long, score double"
        merge = partial(merged, k=k, order=["score", "vec_id"])
        return search_shards(
            self.graphs,
            Graph,
            self.n_shards,
            queries,
            n_query_partitions,
            search,
            schema,
            merge,
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder, so that any later application can read it with :meth:`load`."""
        self.graphs.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        graphs = spark.read.parquet(folder)
        return cls(graphs, count_shards(graphs))


def build_vector_index(
    vectors: DataFrame,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    shard_rows: int = 8192,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding``, with about ``shard_rows`` rows per shard.

    Each node keeps up to ``degree`` of its ``beam`` candidate neighbours. A candidate is pruned if it is ``alpha``
    times closer to a selected neighbour than to the node. Rows with a null id are dropped, as are vectors that are
    null, all zero, or contain a null or non-finite value. Only vectors of the same dimension are compared. Rows are
    deduplicated by id and vector, and other columns are ignored. Empty input gives an index that returns no results.
    """
    if min(degree, beam, alpha, shard_rows) < 1:
        raise ValueError("degree, beam, alpha and shard_rows must be at least 1")

    def build_shard_graph(key: tuple, rows: pa.Table) -> pa.Table:
        points, nodes = np.unique(
            _to_matrix(rows["vector"].combine_chunks()), axis=0, return_inverse=True
        )
        nodes, ids = np.unique([nodes.ravel(), rows["vec_id"].to_numpy()], axis=1)
        edges, entry_points = build_graph(
            points, degree, beam, alpha, np.random.default_rng(seed)
        )
        graph = Graph(
            ids=ids,
            copies=np.bincount(nodes),
            vectors=points,
            edges=edges,
            entries=entry_points,
        )
        return pa.table(graph.as_row(shard=key[0].as_py()))

    n_shards = max(1, -(-vectors.count() // shard_rows))
    shard = pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
    sharded_df = _filter_valid_vectors(vectors).withColumns(
        {"shard": shard, "dimensions": size("vector")}
    )
    # Shards are small but CPU-intensive, so repartition explicitly or Spark would coalesce many into one task.
    sharded_df = sharded_df.repartitionById(n_shards, "shard")
    graphs = sharded_df.groupBy("shard", "dimensions").applyInArrow(
        build_shard_graph, f"shard long, {Graph.schema()}"
    )
    return VectorIndex(
        Scratch(vectors.sparkSession, "graphs").keep(graphs, **LARGE_ROW_WRITE_OPTIONS),
        n_shards,
    )


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build a Vamana graph and return its adjacency lists, padded with -1, and its search entry points.

    The graph is initialized randomly and refined in two passes, the first with strict pruning. Each pass processes
    the points in a few rounds. After each round, the reverse of every new edge becomes a candidate for its target.
    """
    n_points, points = len(points), _normalize_to_float32(points)
    edges = rng.integers(0, n_points, (n_points, degree + _CYCLES), np.int32)
    for column in range(degree, degree + _CYCLES):
        cycle = rng.permutation(n_points)
        edges[cycle, column] = np.roll(cycle, 1)
    medoid = _squared_norms(points - points.mean(axis=0)).argmin()
    entry_points = np.append(rng.permutation(n_points)[: _ENTRY_POINTS - 1], medoid)

    def update_edges(
        nodes: np.ndarray, new_candidates: np.ndarray, relaxation: float
    ) -> None:
        candidates = np.hstack([edges[nodes, :degree], new_candidates])
        edges[nodes, :degree] = robust_prune(
            points, nodes, candidates, degree, relaxation
        )

    for relaxation in (1.0, alpha):
        for round_nodes in np.array_split(
            rng.permutation(n_points), min(n_points, _TURNS_PER_PASS)
        ):
            for nodes in _iter_batches(round_nodes):
                update_edges(
                    nodes,
                    beam_search(points, edges, entry_points, points[nodes], width),
                    relaxation,
                )
            sources, columns = np.nonzero(edges[round_nodes, :degree] != _NO_NODE)
            sources, targets = (
                round_nodes[sources],
                edges[round_nodes[sources], columns],
            )
            # An edge's column is its rank at its source, so a high in-degree target gets the sources that rank it best.
            selected, ranks = top_k_hits(targets, columns, sources, degree)
            reverse_candidates = np.full((n_points, degree), _NO_NODE, np.int32)
            reverse_candidates[targets[selected], ranks] = sources[selected]
            for nodes in _iter_batches(np.unique(targets)):
                update_edges(nodes, reverse_candidates[nodes], relaxation)
    return edges, entry_points


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the ``width`` nearest nodes found for each query by best-first graph traversal, padded with -1.

    Each beam entry is packed into one integer, so a plain sort orders the beam. The integer holds the bits of the
    squared distance, with the low bits replaced by the node index and a flag marking the node as expanded.
    """

    def unpack_nodes(packed: np.ndarray) -> np.ndarray:
        return np.where(packed == _VACANT, _NO_NODE, (packed & low_bits_mask) >> 1)

    low_bits_mask = 2 ** (len(points).bit_length() + 1) - 1
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, _NO_NODE] = True
    beam = np.full((len(queries), width), _VACANT)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        candidates = _deduplicate_nodes(candidates)
        unvisited = np.flatnonzero(
            ~visited.take(active[:, None] * visited.shape[1] + candidates)
        )
        query_indices, nodes, sq_dists = (
            active[unvisited // candidates.shape[1]],
            candidates.take(unvisited),
            np.empty(len(unvisited)),
        )
        visited[query_indices, nodes] = True
        for dist_batch, query_batch, node_batch in zip(
            *(
                _iter_batches(values, 1024)
                for values in (sq_dists, query_indices, nodes)
            )
        ):
            dist_batch[:] = _squared_norms(
                points.take(node_batch, axis=0) - queries.take(query_batch, axis=0)
            )
        packed_candidates = np.full(candidates.shape, _VACANT)
        packed_candidates.put(
            unvisited, sq_dists.view(np.int64) & ~low_bits_mask | nodes << 1
        )
        beam[active] = best = np.sort(
            np.hstack([beam[active], packed_candidates]), axis=1
        )[:, :width]

        expanded = (best & 1).astype(bool)
        has_unexpanded = ~expanded.all(axis=1)
        active = active[has_unexpanded]
        to_expand = (
            active[:, None],
            np.argsort(expanded[has_unexpanded], axis=1, kind="stable")[
                :, :_EXPANDED_PER_STEP
            ],
        )
        candidates = edges[unpack_nodes(beam[to_expand])].reshape(
            len(active), to_expand[1].shape[1] * edges.shape[1]
        )
        beam[to_expand] |= 1
    return unpack_nodes(beam)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, padded with -1.

    Repeatedly selects the nearest candidate that is not occluded. In the first pass, a candidate is occluded if it is
    closer to a selected neighbour than to the node. If slots remain, a second pass occludes only candidates that are
    ``alpha`` times closer.
    """
    candidates = _deduplicate_nodes(
        np.where(candidates == nodes[:, None], _NO_NODE, candidates)
    )
    offsets = points.take(candidates, axis=0)
    offsets -= points[nodes, None]
    node_sq_dists = np.einsum("ijk,ijk->ij", offsets, offsets)
    rows = np.arange(len(nodes))
    neighbour_sq_dists = np.where(candidates == _NO_NODE, -1, np.inf).astype(
        points.dtype
    )
    dot_products = offsets @ np.ascontiguousarray(offsets.swapaxes(1, 2))
    edges = np.full((len(nodes), degree), _NO_NODE, np.int32)
    n_edges = np.zeros(len(nodes), np.int64)
    for relaxation in sorted({1.0, alpha}):
        active = rows[n_edges < degree]
        while len(active):
            eligible_sq_dists = np.where(
                relaxation**2 * neighbour_sq_dists[active] > node_sq_dists[active],
                node_sq_dists[active],
                np.inf,
            )
            selected = eligible_sq_dists.argmin(axis=1)
            has_candidate = eligible_sq_dists[rows[: len(active)], selected] < np.inf
            active = active[has_candidate]
            selected = selected[has_candidate]
            edges[active, n_edges[active]] = candidates[active, selected]
            n_edges[active] += 1
            selected_sq_dists = (
                node_sq_dists[active]
                + node_sq_dists[active, selected, None]
                - 2 * dot_products[active, selected]
            )
            neighbour_sq_dists[active] = np.minimum(
                neighbour_sq_dists[active], selected_sq_dists
            )
            neighbour_sq_dists[active, selected] = -1
            active = active[n_edges[active] < degree]
    return edges


def _normalize_to_float32(points: np.ndarray) -> np.ndarray:
    """Centre points on their median and scale by their typical distance from it, so any magnitude fits in float32."""
    offsets = points / 4 - np.median(points / 4, axis=0)
    max_offsets = np.abs(offsets).max(axis=1)
    with np.errstate(over="ignore"):
        return (
            (offsets / (np.median(max_offsets) or max_offsets.max() or 1))
            .clip(-1e15, 1e15)
            .astype(np.float32)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return typed_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _search_graphs(
    graphs: list[Graph], asked: pa.RecordBatch, k: int, width: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    for graph in graphs:
        points, edges = (
            array.reshape(len(graph.copies), -1)
            for array in (graph.vectors, graph.edges)
        )
        same_dim_queries = asked.filter(
            pc.equal(pc.list_value_length(asked["vector"]), points.shape[1])
        )
        for start in range(0, same_dim_queries.num_rows, _AT_ONCE):
            batch = same_dim_queries.slice(start, _AT_ONCE)
            queries = _to_matrix(batch["vector"])
            query_ids = batch["vec_id"].to_numpy()
            beam = beam_search(points, edges, graph.entries, queries, width)
            rows = np.nonzero(beam != _NO_NODE)[0]
            nodes = beam[beam != _NO_NODE]
            distances = np.sqrt(np.square(points[nodes] - queries[rows]).sum(axis=1))
            # Duplicate vectors tie on distance, so only the first k ids other than the query's own can make the top k.
            id_counts = np.minimum(graph.copies[nodes], k + 1)
            ids = graph.ids[
                concat_ranges(lengths_to_bounds(graph.copies)[nodes], id_counts)
            ]
            hits = {
                "query_id": np.repeat(query_ids[rows], id_counts),
                "vec_id": ids,
                "score": np.repeat(distances, id_counts),
            }
            if skip_own:
                hits = {
                    name: values[ids != hits["query_id"]]
                    for name, values in hits.items()
                }
            yield pa.record_batch(hits).take(
                top_k_hits(hits["query_id"], hits["score"], hits["vec_id"], k)[0]
            )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", offsets, offsets)


def _iter_batches(
    items: np.ndarray, batch_size: int = _AT_ONCE
) -> Iterator[np.ndarray]:
    return (
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    )


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = _NO_NODE
    return nodes
