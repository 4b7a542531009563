"""An exact Jaccard self-join on word shingles, using k-wise prefix signatures (Wang et al., SIGMOD 2016).

1. Count shingles across the corpus and sort each document's shingles by ascending frequency. Prune documents that
   have too few shared shingles to reach the threshold.
2. Collapse documents with the same size and the same shared shingles into one *profile*, since they are equally
   similar to every other document. This deduplicates any number of exact copies and filled-in templates.
3. Generate signatures from a prefix of each profile's sorted shingles: rare shingles individually, frequent ones in
   pairs or triples, which need a longer prefix. Two linked profiles always share a signature.
4. Group the profiles that share a signature (``guests``) under the most typical one (``host``), and verify each
   candidate group by exact intersection. Large groups are split into tiles of bounded size, which return a spanning
   forest and link counts instead of pairs. Candidates already connected to the host need no pairwise comparison.
5. Merge the forests into connected components.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from emberlake.llm import arrays
from emberlake.llm.frames import nest_rows, deduplicate_by_key, text_hash, unnest_rows
from emberlake.llm.ngrams import Block, Corpus, Occurrences
from emberlake.llm.words import CHUNK_BYTES
from emberlake.operators.components import connected_components
from emberlake.scratch import Scratch, materialize

_HASH_BASE = 0xD1342543DE82EF95
_PROFILE_COLUMNS = ["n_shingles", "n_shared", "digest", "second_digest"]
_SHINGLE_SETS_SCHEMA = f"doc_id long, text_hash long, {', '.join(f'{name} long' for name in _PROFILE_COLUMNS)}, shingles binary, counts binary"
_SIGNATURES_SCHEMA = "node long, n_shingles long, n_shared long, typicality double, signature long, reach long, indexed boolean"
_SHINGLES_PER_TILE_ROW = 512
_MATRIX_COLUMNS = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    class_limits: Sequence[int] = (8, 256),
    tile_rows: int = 1024,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Link and cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its connected
    component), ``n_links`` and ``text_hash``. A-Z are lowercased. A text shorter than ``width`` words is one shingle,
    and a null text or one with no words has no links. The threshold is inclusive. Rows that share a ``doc_id`` are
    treated as separate documents. Rows with a null ``doc_id`` are dropped, and other columns are ignored.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but the cost for a large group of
    near duplicates is linear in its size, whereas counting has to visit every link.

    The remaining arguments affect performance only. Shingles whose document frequency exceeds the first of
    ``class_limits`` form signatures in pairs, those above the second in triples, and so on. A tile compares about
    ``tile_rows`` by ``tile_rows`` profiles, or fewer if they are long.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    least = Fraction(threshold).limit_denominator(10**6)
    spark = docs.sparkSession
    with Scratch(spark, "jaccard") as scratch:
        with Scratch(spark, "shingles") as shingle_scratch:
            corpus = Corpus(
                docs,
                shingle_scratch,
                tag=text_hash(),
                lower=True,
                block_bytes=block_bytes,
            )
            counts = corpus.total(partial(_extract_shingles, width=width), count=np.add)
            sets = corpus.map(
                partial(_build_ordered_sets, least=least), _SHINGLE_SETS_SCHEMA, counts
            )
            sets = scratch.keep(
                sets.withColumn("node", monotonically_increasing_id()),
                **arrays.LARGE_ROW_WRITE_OPTIONS,
            )

        profiles = sets.where("n_shared > 0").groupBy(_PROFILE_COLUMNS)
        member_aggs = (
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_doc"),
            F.count("*").alias("members"),
        )
        content_aggs = (any_value(name).alias(name) for name in ("shingles", "counts"))
        profiles = scratch.keep(
            profiles.agg(*member_aggs, *content_aggs), **arrays.LARGE_ROW_WRITE_OPTIONS
        )

        signatures = scratch.keep(
            profiles.mapInArrow(
                partial(_compute_signatures, least=least, class_limits=class_limits),
                _SIGNATURES_SCHEMA,
            )
        )
        forests = _build_spanning_forests(
            _build_candidate_groups(signatures, scratch, tile_rows),
            profiles,
            least,
            count_links,
            scratch,
        )
        clusters = _assign_clusters(
            sets, _linked_profiles(profiles, forests, least, scratch)
        )
        return materialize(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **tuning
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each :func:`cluster_near_duplicates` component.

    All columns are preserved. Texts with no words have no links, so they are kept. Rows with the same ``doc_id`` and
    text are deduplicated.
    """
    canonical = cluster_near_duplicates(
        docs, width, threshold, count_links=False, **tuning
    ).where("doc_id = component_id")
    rows = nest_rows(docs, doc_id=col("doc_id"), text_hash=text_hash()).join(
        canonical, ["doc_id", "text_hash"], "semi"
    )
    return unnest_rows(deduplicate_by_key(rows, "doc_id", "text_hash"))


def prefix_signatures(
    shingles: Sequence[int],
    arities: Sequence[int],
    size: int,
    least: Fraction,
    max_arity: int,
) -> Iterator[tuple[int, int, bool]]:
    """Yield the prefix signatures of a set of ``size`` shingles, given its shared shingles in corpus-wide order.

    Shingles are grouped by arity and hash, and a group of arity k emits a signature for each k-combination of its
    members. Another set that shares no signature so far contains at most k - 1 shingles of each group. The prefix ends
    once such a set would be missing too many shingles to reach the similarity threshold ``least``. Set sizes are
    banded by powers of two, and a pair is matched in the band of its smaller set. Higher bands have more groups, so
    the number of signatures grows linearly with set size.

    Each result is ``(signature, max_match_size, indexed)``: the signature, the size of the largest matching set for
    which it can be the first shared signature, and whether this set can be the smaller one of such a pair.
    """
    min_overlap = math.ceil(least * size)
    slack_per_group = max(1, max_arity * (max_arity - 1) // 2)
    for band in range(min_overlap.bit_length(), size.bit_length() + 1):
        min_size = 2 ** (band - 1)
        # Sets too small to fill their groups skip grouping and use single-shingle signatures.
        n_groups = min(
            max(1, int((1 - least) * min_size)),
            (math.ceil(least * min_size) - 1) // slack_per_group,
        )
        groups = defaultdict(list)
        max_overlap = len(shingles)
        for shingle, arity in zip(shingles, arities):
            if max_overlap < min_overlap:
                break
            group, arity = (
                (groups[arity, shingle % n_groups], arity) if n_groups else ([], 1)
            )
            if len(group) >= arity - 1:
                max_match_size = (
                    max_overlap * least.denominator // least.numerator
                    + max_overlap
                    - size
                )
                indexed = band == size.bit_length() and max_match_size >= size
                for others in combinations(group, arity - 1):
                    yield (
                        band + shingle + sum(others)
                    ) % 2**63, max_match_size, indexed
                max_overlap -= 1
            group.append(shingle)


def _meets_threshold(overlap, sizes, least: Fraction):
    """Check whether two sets reach Jaccard similarity ``least``, given their overlap and the sum of their sizes.

    Accepts scalars, arrays or columns.
    """
    return overlap * least.denominator >= (sizes - overlap) * least.numerator


def _extract_shingles(block: Block, width: int) -> Occurrences:
    shingles_per_doc = np.maximum(block.lengths - width + 1, block.lengths > 0)
    rows = arrays.parent_indices(shingles_per_doc)
    starts = arrays.concat_ranges(block.bounds[:-1], shingles_per_doc)
    keys = arrays.splitmix64(
        arrays.rabin_karp(
            block.words,
            starts,
            starts + np.minimum(block.lengths, width)[rows],
            _HASH_BASE,
        )
    )
    is_first = ~arrays.is_duplicate(arrays.hash_with_row(keys, rows))
    return {
        "key": keys[is_first],
        "count": np.ones(is_first.sum(), np.int8),
        "row": rows[is_first],
    }


def _build_ordered_sets(
    block: Block, shingles: Occurrences, least: Fraction
) -> pa.Table:
    """Return each document's shared shingles, rarest first, or an empty set if they cannot reach the threshold."""
    keys = shingles["key"]
    counts = shingles["count"]
    rows = shingles["row"]
    sizes = np.bincount(rows, minlength=len(block.doc_ids))
    n_shared = np.bincount(rows[counts > 1], minlength=len(sizes))
    n_shared[~_meets_threshold(n_shared, sizes + n_shared, least)] = 0
    shared_idx = np.flatnonzero((counts > 1) & (n_shared > 0)[rows])
    shared_idx = shared_idx[
        np.lexsort((keys[shared_idx], counts[shared_idx], rows[shared_idx]))
    ]
    bounds = arrays.lengths_to_bounds(n_shared)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text_hash": block.tags,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": arrays.sums(keys[shared_idx], bounds).view(np.int64),
            "second_digest": arrays.sums(
                arrays.splitmix64(keys[shared_idx]), bounds
            ).view(np.int64),
            "shingles": arrays.pack_lists(keys[shared_idx], bounds),
            "counts": arrays.pack_lists(counts[shared_idx], bounds),
        }
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], least: Fraction, class_limits: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.slices_by_size(batch["n_shared"].to_numpy(), 2**19):
            profiles, signatures = batch[row_slice], []
            for profile in profiles.select(
                ["n_shingles", "members", "shingles", "counts"]
            ).to_pylist():
                counts = np.frombuffer(profile["counts"], np.int64)
                shared_externally = counts > profile["members"]
                shingles = np.frombuffer(profile["shingles"], np.uint64)[
                    shared_externally
                ].tolist()
                arities = (
                    np.searchsorted(class_limits, counts[shared_externally]) + 1
                ).tolist()
                entries = prefix_signatures(
                    shingles,
                    arities,
                    profile["n_shingles"],
                    least,
                    len(class_limits) + 1,
                )
                signatures.append(np.array(list(entries), np.int64).reshape(-1, 3))
            counts, bounds = arrays.unpack_lists(profiles["counts"], np.int64)
            profile_columns = {
                name: profiles[name].to_numpy()
                for name in ("node", "n_shingles", "n_shared")
            }
            # Among near duplicates, the profile with the most frequent shingles is the one most others link to.
            profile_columns["typicality"] = (
                arrays.sums(counts, bounds) / profile_columns["n_shingles"]
            )
            columns = {
                name: np.repeat(values, [*map(len, signatures)])
                for name, values in profile_columns.items()
            }
            signature, max_match_size, indexed = np.concatenate(signatures).T
            yield pa.record_batch(
                columns
                | {
                    "signature": signature,
                    "reach": max_match_size,
                    "indexed": indexed > 0,
                }
            )


def _build_candidate_groups(
    signatures: DataFrame, scratch: Scratch, tile_rows: int
) -> DataFrame:
    """Return one row per profile and candidate group, with the group's ``host`` and ``guests`` and ``slices`` counts.

    Near duplicates share many signatures but few hosts, so each set is shuffled about once rather than once per
    signature or pair.
    """
    hosts = signatures.groupBy("signature").agg(
        F.max(when(col("indexed"), struct("typicality", "node"))).node.alias("host"),
        F.min(when(col("indexed"), col("n_shingles"))).alias("smallest"),
        F.count("*").alias("holders"),
    )
    hosts = scratch.keep(
        hosts.where("holders > 1 AND host IS NOT NULL").drop("holders")
    )
    candidates = (
        signatures.join(hosts, "signature")
        .where("reach >= smallest")
        .select("host", "node", "n_shared")
    )
    candidates = scratch.keep(candidates.distinct())
    weight = greatest(F.count("*"), F.sum("n_shared") / _SHINGLES_PER_TILE_ROW)
    groups = candidates.groupBy("host").agg(
        F.count("*").alias("guests"), ceil(weight / tile_rows).alias("slices")
    )
    groups = scratch.keep(
        groups.where("guests > 1").withColumn("slices", F.least("guests", "slices"))
    )
    return candidates.join(groups, "host")


def _build_spanning_forests(
    guests: DataFrame,
    profiles: DataFrame,
    least: Fraction,
    count_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per tile and linked profile, with its ``root`` and its ``links`` to other profiles' documents.

    When counting links, all pairs of slices in a candidate group are compared. Otherwise, a first pass compares each
    slice only with itself and the host. Candidates still not connected to the host are then hash-partitioned into
    ``open`` slices, which are compared with all other slices.
    """

    def verify_slices(rows: DataFrame, own: Column, others: Column) -> DataFrame:
        slice_pairs = transform(
            others,
            lambda other: struct(nvl(own, other).alias("own"), other.alias("other")),
        )
        return scratch.keep(
            _verified(
                rows.withColumn("meetings", slice_pairs), profiles, least, count_links
            )
        )

    def assign_slice(count_column: str) -> Column:
        return pmod(xxhash64("node"), col(count_column))

    def list_slices(count: Column) -> Column:
        return sequence(lit(0), count - 1)

    if count_links:
        return verify_slices(guests, assign_slice("slices"), list_slices(col("slices")))
    target_slices = when(
        col("node") == col("host"), list_slices(col("slices"))
    ).otherwise(array(assign_slice("slices")))
    first_pass = verify_slices(guests, lit(None), target_slices)
    large_groups = guests.where("slices > 1")
    if large_groups.isEmpty():
        return first_pass

    components = _merge_forests(first_pass)
    connected = large_groups.join(components, "node").join(
        components.toDF("host", "component"), ["host", "component"], "semi"
    )
    connected = scratch.keep(
        connected.select("host", "node", lit(True).alias("with_host"))
    )
    counts = scratch.keep(connected.groupBy("host").agg(F.count("*").alias("settled")))
    large_groups = (
        large_groups.join(counts, "host", "left")
        .join(connected, ["host", "node"], "left")
        .fillna({"settled": 0})
    )
    subgroup_sizes = {"open": col("guests") - col("settled"), "closed": col("settled")}
    large_groups = large_groups.withColumns(
        {
            name: ceil(col("slices") * n / col("guests"))
            for name, n in subgroup_sizes.items()
        }
    )
    own = when(col("with_host"), col("open") + assign_slice("closed")).otherwise(
        assign_slice("open")
    )
    others = list_slices(
        col("open") + when(col("with_host"), 0).otherwise(col("closed"))
    )
    return first_pass.union(verify_slices(large_groups.where("open > 0"), own, others))


def _merge_forests(forests: DataFrame) -> DataFrame:
    return connected_components(
        forests.select(col("node").alias("a"), col("root").alias("b"))
    )


def _verified(
    guests: DataFrame, profiles: DataFrame, least: Fraction, count_once: bool
) -> DataFrame:
    """Shuffle each candidate's set to one tile per ``(own, other)`` slice pair in ``meetings`` and verify the tiles."""

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, key[1].as_py(), key[2].as_py(), least)

    memberships = guests.groupBy("node").agg(
        collect_list(struct("host", "meetings")).alias("joins")
    )
    earlier_hosts = F.filter(
        "joins.host", lambda other: (other < col("host")) & count_once
    ).alias("earlier_hosts")
    profile_columns = ["node", "n_shingles", "members", "shingles"]
    return (
        memberships.join(profiles.select(profile_columns), "node")
        .select("*", inline("joins"))
        .select(*profile_columns, "host", earlier_hosts, inline("meetings"))
        .withColumns({"low": F.least("own", "other"), "high": greatest("own", "other")})
        .groupBy("host", "low", "high")
        .applyInArrow(verify_tile, "node long, root long, links long")
    )


def _compute_tile_links(
    tile: pa.Table, low: int, high: int, least: Fraction
) -> pa.Table:
    nodes, sizes, members, slices = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "members", "own")
    )
    left = np.flatnonzero(slices == low)
    right = np.flatnonzero(slices == high)
    overlap = _intersection_sizes(
        *arrays.unpack_lists(tile["shingles"], np.uint64), left, right
    )
    linked = _meets_threshold(overlap, sizes[left, None] + sizes[right], least)
    # A pair that appears in several candidate groups is counted only in the first.
    hosts = tile["earlier_hosts"].combine_chunks()
    linked &= (
        _intersection_sizes(
            hosts.values.to_numpy(), hosts.offsets.to_numpy(), left, right
        )
        == 0
    )
    a, b = np.nonzero(np.triu(linked, 1) if low == high else linked)
    a, b = left[a], right[b]
    links = (
        np.bincount(a, members[b], len(nodes)) + np.bincount(b, members[a], len(nodes))
    ).astype(np.int64)

    node_order = np.argsort(nodes)
    root = np.argsort(node_order)
    while len(unmerged := np.flatnonzero(root[a] != root[b])):
        np.minimum.at(root, a[unmerged], root[b[unmerged]])
        np.minimum.at(root, b[unmerged], root[a[unmerged]])
        root = root[node_order[root]]
    return pa.table(
        {"node": nodes, "root": nodes[node_order[root]], "links": links}
    ).filter(links > 0)


def _intersection_sizes(
    items: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying 0/1 matrices of bounded width."""
    codes, _ = pd.factorize(items)
    shared = np.bincount(codes) > 1
    rows = arrays.parent_indices(np.diff(bounds))[shared[codes]]
    columns = (np.cumsum(shared) - 1)[codes[shared[codes]]]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, shared.sum(), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(bounds) - 1, min(_MATRIX_COLUMNS, shared.sum() - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _linked_profiles(
    profiles: DataFrame, forests: DataFrame, least: Fraction, scratch: Scratch
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for profiles whose documents link to each other or to other profiles."""
    internal_links = when(
        _meets_threshold(col("n_shared"), 2 * col("n_shingles"), least),
        col("members") - 1,
    )
    linked = scratch.keep(
        profiles.join(
            forests.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(_merge_forests(forests), "node", "left")
        .withColumn("n_links", zeroifnull("links") + internal_links.otherwise(0))
        .where("n_links > 0")
        .select(
            *_PROFILE_COLUMNS,
            "first_doc",
            "n_links",
            coalesce("component", "node").alias("component"),
        )
    )
    component_ids = scratch.keep(
        linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    )
    return linked.join(component_ids, "component").select(
        *_PROFILE_COLUMNS, "component_id", "n_links"
    )


def _assign_clusters(sets: DataFrame, linked: DataFrame) -> DataFrame:
    candidates = sets.where("n_shared > 0").join(linked, _PROFILE_COLUMNS, "left")
    return candidates.unionByName(
        sets.where("n_shared = 0"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        "text_hash",
    )
