"""Exact BM25 top-k search on a sharded inverted index with block-max WAND (Ding and Suel, SIGIR 2011).

The index is built without a shuffle, in segments of a few megabytes. Term and length statistics are corpus-wide,
so scores do not depend on the shard, and merging each shard's top k gives the exact global top k.

Each task merges its shard's segments into one inverted index. A query first scans its short posting lists and fully
scores their best documents, which gives a *threshold* that every top-k result must reach. Its long posting lists are
ordered by descending document frequency, and the *pivot* is the list at which their cumulative upper bound reaches the
threshold. A document that appears only in lists before the pivot, the *non-essential* lists, cannot make the top k, so
those lists are not scanned. The remaining lists generate candidates. The block maxima of the non-essential lists then
give a tighter bound, and only candidates that can still reach the threshold are looked up in them. All steps are
vectorized over arrays of documents instead of using cursors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from emberlake.llm.arrays import (
    LARGE_ROW_WRITE_OPTIONS,
    ArrayRow,
    lengths_to_bounds,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_bounds,
)
from emberlake.llm.frames import (
    nest_rows,
    select_texts_with_id,
    deduplicate_by_key,
    unnest_rows,
)
from emberlake.llm.shards import merged, search_shards, count_shards
from emberlake.llm.words import CHUNK_BYTES, Words, iter_text_chunks
from emberlake.scratch import Scratch

# Each term's score is rounded up to an integer multiple of _UNIT. Sums are then exact in any order, so identical
# documents tie exactly, regardless of pruning.
_UNIT, _ANY_HIT = 2.0**-34, 1.0
_DOCS_PER_BLOCK = 8
# Only posting lists covering at least this fraction of a shard are worth skipping, and are stored for direct lookup.
_LONG_LIST_FRACTION = 1 / 16
# Upper bounds are single precision, so they are inflated by this relative tolerance for each rounding step.
_SCORE_TOLERANCE = 2.0**-22
_SEEDS_PER_HIT = 8
_POSTINGS_PER_BATCH = 2**18


class Lexicon(ArrayRow):
    """A segment's term hashes and the length of each term's posting list."""

    FIELDS = {"terms": np.uint64, "list_sizes": np.int32}


class Segment(Lexicon):
    """Posting lists for a batch of documents. A posting is a segment-local row index and a term frequency."""

    FIELDS = Lexicon.FIELDS | {
        "doc_ids": np.int64,
        "lengths": np.int64,
        "rows": np.int32,
        "counts": np.int32,
    }


class QueryBlock(ArrayRow):
    """A batch of queries, where query ``i`` has ``sizes[i]`` entries in ``codes``, most frequent term first.

    ``codes`` are indices into ``terms`` and ``weights``. Weights are expressed in units of ``_UNIT``.
    """

    FIELDS = {
        "query_ids": np.int64,
        "sizes": np.int64,
        "codes": np.int32,
        "terms": np.uint64,
        "weights": np.float64,
    }


@dataclass(frozen=True)
class TextIndex:
    """A BM25 index: segments with their ``shard``, the number of ``documents`` per ``term``, and corpus totals."""

    segments: DataFrame
    terms: DataFrame
    n_shards: int
    n_documents: int
    n_words: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        lane_words: int = 10_000_000,
    ) -> DataFrame:
        """Find the top ``k`` documents for each ``query_id``, using all distinct words in its ``text``.

        Returns ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``; ties go to the smaller id. A term in ``n`` of
        ``N`` documents has IDF ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Only documents that share a word with the query
        match, so a null or empty query has no hits. Queries are deduplicated by id. Each task searches one shard
        for about ``lane_words`` query words, which affects performance but never the result.
        """
        if min(k, lane_words) < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError(
                "k and lane_words must be at least 1, k1 at least 0, and b from 0 to 1"
            )
        scratch = Scratch(queries.sparkSession, "queries")
        queries = select_texts_with_id(
            queries.select(col("query_id").alias("doc_id"), "text")
        )
        query_segments = _build_segments(
            unnest_rows(
                deduplicate_by_key(nest_rows(queries, doc_id=col("doc_id")), "doc_id")
            ),
            scratch,
            CHUNK_BYTES,
        )
        n_lanes = max(1, -(-_count_docs_and_words(query_segments)[1] // lane_words))
        load = partial(
            WandIndex,
            k1=k1,
            b=b,
            mean_length=max(self.n_words, 1) / max(self.n_documents, 1),
        )
        blocks = self._weighted(query_segments, scratch)
        schema = "query_id long, doc_id long, score double"
        search = partial(_search_shard, k=k)
        merge = partial(merged, k=k, order=[desc("score"), "doc_id"])
        return search_shards(
            self.segments,
            Segment,
            self.n_shards,
            blocks,
            n_lanes,
            search,
            schema,
            merge,
            load,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, so that a later application can read it with :meth:`load`."""
        self.segments.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{path}/segments"
        )
        self.terms.write.parquet(f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextIndex":
        segments, terms = (
            spark.read.parquet(f"{path}/{name}") for name in ("segments", "terms")
        )
        return cls(
            segments, terms, count_shards(segments), *_count_docs_and_words(segments)
        )

    def _weighted(self, segments: DataFrame, scratch: Scratch) -> DataFrame:
        """Build IDF-weighted query blocks. Each term is joined once per block, so common words are not hot keys."""
        idf = (
            log1p(
                (self.n_documents - col("documents") + 0.5) / (col("documents") + 0.5)
            )
            / _UNIT
        )
        term_weights = (
            _posting_list_stats(segments)
            .join(self.terms, "term")
            .select("segment", "place", idf.alias("weight"))
        )
        cogrouped = segments.groupBy("segment").cogroup(
            scratch.keep(term_weights).groupBy("segment")
        )
        return scratch.keep(
            cogrouped.applyInArrow(_build_query_block, QueryBlock.schema()),
            **LARGE_ROW_WRITE_OPTIONS,
        )


def build_text_index(
    docs: DataFrame, shard_words: int = 10_000_000, segment_bytes: int = CHUNK_BYTES
) -> TextIndex:
    """Index every word of every document, ASCII-lowercased, in shards of about ``shard_words`` words.

    Null or empty text counts as a zero-length document that never matches. Duplicate rows are indexed separately, rows
    without a ``doc_id`` are dropped, and other columns are ignored. Empty input gives an index that returns no hits.
    """
    scratch = Scratch(docs.sparkSession, "postings")
    segments = _build_segments(select_texts_with_id(docs), scratch, segment_bytes)
    n_documents, n_words = _count_docs_and_words(segments)
    terms = scratch.keep(
        _posting_list_stats(segments)
        .groupBy("term")
        .agg(F.sum("size").alias("documents"))
    )
    n_shards = max(1, -(-(n_words + n_documents) // shard_words))
    # Assign each task's segments round-robin from a per-task offset. This balances shards better than hashing each one.
    first_shard = F.hash(shiftright("segment", 33))
    sharded_segments = segments.withColumn(
        "shard", pmod(first_shard + col("segment"), lit(n_shards))
    )
    return TextIndex(sharded_segments, terms, n_shards, n_documents, n_words)


def invert(chunk: pa.RecordBatch) -> Segment:
    """Build an inverted index segment from a batch of documents."""
    words = Words.of(pc.ascii_lower(chunk["text"]))
    postings = np.sort(
        words.codes.astype(np.int64) << 32 | parent_indices(words.lengths)
    )
    runs = run_bounds(postings)
    postings = postings[runs[:-1]]
    posting_lists = {
        "list_sizes": np.bincount(postings >> 32),
        "rows": postings & 0xFFFFFFFF,
        "counts": np.diff(runs),
    }
    return Segment(
        doc_ids=chunk["doc_id"],
        lengths=words.lengths,
        terms=words.hashes(),
        **posting_lists,
    )


class WandIndex:
    """A shard's segments merged into one index. Rows are sorted by document length to keep block maxima tight.

    A posting has a row index and an impact, its score per unit of term weight. Each long posting list also has a *slot*
    in two dense tables: term frequencies by row, for lookups in non-essential lists, and maximum impacts by block.
    """

    def __init__(
        self, segments: list[Segment], k1: float, b: float, mean_length: float
    ):
        def concat_field(name: str) -> np.ndarray:
            return np.concatenate([getattr(segment, name) for segment in segments])

        def split_by_segment(values: np.ndarray, name: str) -> list[np.ndarray]:
            return np.split(
                values,
                lengths_to_bounds(
                    [len(getattr(segment, name)) for segment in segments]
                )[1:-1],
            )

        (term_ids, terms), order = pd.factorize(
            concat_field("terms"), size_hint=1
        ), np.argsort(concat_field("lengths"))
        self.terms = pd.Index(terms)
        self.postings_read = 0
        self._doc_ids = concat_field("doc_ids")[order]
        self._width = -(-len(order) // _DOCS_PER_BLOCK) * _DOCS_PER_BLOCK
        self._k1 = k1
        self._damping = k1 * (1 - b + b * concat_field("lengths")[order] / mean_length)
        self._sizes = np.bincount(term_ids, concat_field("list_sizes")).astype(np.int64)
        self._starts, n_postings = (
            lengths_to_bounds(self._sizes)[:-1],
            self._sizes.sum(),
        )
        self._rows = np.empty(n_postings, np.min_scalar_type(self._width))
        self._impacts = np.empty(n_postings)

        is_long = self._sizes >= _LONG_LIST_FRACTION * self._width
        count_type = np.min_scalar_type(
            max(segment.counts.max(initial=0) for segment in segments)
        )
        self._slot = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self._counts = np.zeros((self._width, is_long.sum()), count_type)
        self._block_max = np.zeros(
            (is_long.sum(), self._width // _DOCS_PER_BLOCK), np.float32
        )

        write_offsets = self._starts.copy()
        for segment, segment_term_ids, rows in zip(
            segments,
            split_by_segment(term_ids, "terms"),
            split_by_segment(np.argsort(order), "doc_ids"),
        ):
            self._add(
                segment,
                write_offsets[segment_term_ids],
                self._slot[segment_term_ids],
                rows,
            )
            write_offsets[segment_term_ids] += segment.list_sizes
        self._list_max = self._block_max.max(axis=1)

    def top(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` document ids and scores. Query terms and weights must be ordered most frequent first."""
        # Always scan the rarest term's list, even if it is long, so that a query of common words also gets a threshold.
        deferred = self._slot[term_ids] >= 0
        deferred[-1:] = False
        scores = np.zeros(self._width)
        self._walk(term_ids[~deferred], weights[~deferred], scores)
        term_ids, slots, weights = (
            term_ids[deferred],
            self._slot[term_ids[deferred]],
            weights[deferred],
        )
        threshold = self._threshold(scores, slots, weights, k)

        pivot = np.searchsorted(
            np.ceil(weights * self._list_max[slots]).cumsum(), threshold
        )
        self._walk(term_ids[pivot:], weights[pivot:], scores)
        slots, weights = slots[:pivot], weights[:pivot]
        block_upper_bounds = (
            weights.astype(np.float32) @ self._block_max[slots]
        ).astype(np.float64)
        min_scores = np.maximum(
            threshold - block_upper_bounds * (1 + _SCORE_TOLERANCE * pivot) - pivot,
            _ANY_HIT,
        )
        rows = np.flatnonzero(scores >= min_scores.repeat(_DOCS_PER_BLOCK))

        scores = scores[rows] + self._look_up(rows, slots, weights)
        doc_ids = self._doc_ids[rows[scores >= threshold]]
        scores = scores[scores >= threshold]
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return doc_ids[top_k], scores[top_k]

    def _add(
        self, segment: Segment, starts: np.ndarray, slots: np.ndarray, rows: np.ndarray
    ) -> None:
        """Add a segment, given each posting list's write offset and slot, and each document's row index."""
        positions = concat_ranges(starts, segment.list_sizes)
        rows = rows[segment.rows]
        impacts = self._impacts_of(segment.counts, rows)
        slots = slots.repeat(segment.list_sizes)
        self._rows[positions], self._impacts[positions] = rows, impacts
        long_postings = np.flatnonzero(slots >= 0)
        rows = rows[long_postings]
        slots = slots[long_postings]
        upper_bounds = (impacts[long_postings] * (1 + _SCORE_TOLERANCE)).astype(
            np.float32
        )
        self._counts[rows, slots] = segment.counts[long_postings]
        np.maximum.at(
            self._block_max.ravel(),
            (slots * self._width + rows) // _DOCS_PER_BLOCK,
            upper_bounds,
        )

    def _impacts_of(self, term_freqs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (
            term_freqs
            * (self._k1 + 1.0)
            / (np.maximum(term_freqs, 1) + self._damping[rows])
        )

    def _threshold(
        self, scores: np.ndarray, slots: np.ndarray, weights: np.ndarray, k: int
    ) -> float:
        """Return the k-th best full score among the top rows by ``scores``, which exclude the lists in ``slots``."""
        # Sorting only the maximum of each small group of rows is much cheaper, and enough rows still reach the cutoff.
        cutoff = np.sort(scores.reshape(_DOCS_PER_BLOCK, -1).max(axis=0))[
            -_SEEDS_PER_HIT * k :
        ][0]
        seeds = np.flatnonzero(scores >= max(cutoff, _ANY_HIT))
        return (
            np.sort(scores[seeds] + self._look_up(seeds, slots, weights))[-k]
            if len(seeds) >= k
            else _ANY_HIT
        )

    def _walk(
        self, term_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Scan the posting lists of ``term_ids`` and add their contributions to ``scores`` in place."""
        starts = self._starts[term_ids]
        sizes = self._sizes[term_ids]
        spans = list(map(slice, starts.tolist(), (starts + sizes).tolist()))
        for batch in slices_by_size(sizes, _POSTINGS_PER_BATCH):
            rows = np.concatenate([self._rows[span] for span in spans[batch]])
            contributions = np.concatenate(
                [self._impacts[span] for span in spans[batch]]
            )
            contributions *= weights[batch].repeat(sizes[batch])
            np.add.at(scores, rows, np.ceil(contributions, out=contributions))
            self.postings_read += len(rows)

    def _look_up(
        self, rows: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the total score contribution of the posting lists in ``slots`` for each of ``rows``."""
        contributions = np.zeros(len(rows))
        batch_size = 1 + _POSTINGS_PER_BATCH // (1 + len(slots))
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size, None]
            term_freqs = self._counts.take(batch_rows * self._counts.shape[1] + slots)
            contributions[start : start + batch_size] = np.ceil(
                weights * self._impacts_of(term_freqs, batch_rows)
            ).sum(axis=1)
            self.postings_read += term_freqs.size
        return contributions


def _build_segments(docs: DataFrame, scratch: Scratch, segment_bytes: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in map(invert, iter_text_chunks(batches, segment_bytes)):
            yield segment.as_row(
                n_documents=len(segment.doc_ids), n_words=segment.lengths.sum()
            )

    segments = docs.mapInArrow(
        build, f"n_documents long, n_words long, {Segment.schema()}"
    )
    return scratch.keep(
        segments.withColumn("segment", monotonically_increasing_id()),
        **LARGE_ROW_WRITE_OPTIONS,
    )


def _count_docs_and_words(segments: DataFrame) -> tuple[int, int]:
    """Return the total document and word counts across ``segments``."""
    return tuple(
        total or 0
        for total in segments.agg(F.sum("n_documents"), F.sum("n_words")).first()
    )


def _posting_list_stats(segments: DataFrame) -> DataFrame:
    """Return one row per posting list: its ``segment``, position in that segment (``place``), ``term`` and ``size``."""

    def explode_lexicons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_id, lexicon in zip(
                batch["segment"].to_pylist(), Lexicon.read(batch)
            ):
                keys = {
                    "segment": np.full(len(lexicon.terms), segment_id),
                    "place": np.arange(len(lexicon.terms)),
                }
                yield pa.record_batch(
                    keys
                    | {"term": lexicon.terms.view(np.int64), "size": lexicon.list_sizes}
                )

    lexicons = segments.select("segment", *Lexicon.FIELDS)
    return lexicons.mapInArrow(
        explode_lexicons, "segment long, place long, term long, size int"
    )


def _build_query_block(stored: pa.Table, known: pa.Table) -> pa.Table:
    """Convert a query segment back into per-query term lists, dropping terms that are not in the corpus."""
    segment = next(Segment.read(stored))
    known = known.sort_by("weight")
    positions = known["place"].to_numpy()
    rows = segment.rows[
        concat_ranges(
            lengths_to_bounds(segment.list_sizes)[positions],
            segment.list_sizes[positions],
        )
    ]
    block = QueryBlock(
        query_ids=segment.doc_ids,
        sizes=np.bincount(rows, minlength=len(segment.doc_ids)),
        codes=parent_indices(segment.list_sizes[positions])[
            np.argsort(rows, kind="stable")
        ],
        terms=segment.terms[positions],
        weights=known["weight"],
    )
    return pa.table(block.as_row())


def _search_shard(
    shard: WandIndex, asked: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    for block in QueryBlock.read(asked):
        term_ids = shard.terms.get_indexer(block.terms)
        matched_codes = (
            codes[term_ids[codes] >= 0]
            for codes in np.split(block.codes, lengths_to_bounds(block.sizes)[1:-1])
        )
        doc_ids, scores = zip(
            *(
                shard.top(term_ids[codes], block.weights[codes], k)
                for codes in matched_codes
            )
        )
        hits = {
            "query_id": block.query_ids.repeat([*map(len, doc_ids)]),
            "doc_id": np.concatenate(doc_ids),
        }
        yield pa.record_batch(hits | {"score": np.concatenate(scores) * _UNIT})
