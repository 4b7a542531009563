"""Exact substring deduplication across a corpus, following Lee et al., ACL 2022.

Each fixed-width window of words gets a Rabin-Karp hash. For each hash, the occurrence count and first document are
aggregated over the whole corpus. Later occurrences are merged into maximal intervals and removed from the text.

Two windows are treated as equal if they share a 64-bit hash and a second hash assigns them to the same bucket. Bucket
size is constant, so the collision rate stays at about 1 in 10**13 windows regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    col,
    concat_ws,
    flatten,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

from emberlake.llm.arrays import (
    parent_indices,
    rabin_karp,
    concat_ranges,
    is_duplicate,
    build_struct_lists,
    hash_with_row,
)
from emberlake.llm.frames import nest_rows, text_hash, unnest_rows
from emberlake.llm.ngrams import Block, Corpus, Occurrences
from emberlake.llm.words import CHUNK_BYTES, WHITESPACE_PATTERN, WORD
from emberlake.scratch import Scratch, materialize

# Two odd multipliers with well-mixed bits.
_KEY_BASE = 0xD1342543DE82EF95
_ROUTE_BASE = 0xF1357AEA2E62A9C5
_INTERVALS_SCHEMA = "doc_id long, text_hash long, n_words long, removed array<struct<start: int, end: int>>"


def deduplicate_substrings(
    docs: DataFrame, width: int = 20, min_count: int = 2, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every window of ``width`` words that duplicates an earlier window.

    A window is earlier if it is in a document with a smaller ``doc_id`` or starts earlier in the same text. Windows are
    compared on the original input, including case and punctuation, and only those occurring at least ``min_count``
    times are removed. Remaining words keep their trailing whitespace, and texts without duplicates are unchanged.

    All input columns are preserved. These columns are added or overwritten: ``n_words`` (the count before removal),
    ``n_removed``, and ``removed`` (the maximal 0-based ``[start, end)`` intervals of removed words).

    Null, empty and short texts have no windows and are unchanged; a text with every word removed becomes empty.
    Rows that share a ``doc_id`` are all kept, and none counts as earlier than another. Rows with a null ``doc_id`` are
    dropped.
    """
    if width < 1 or min_count < 2:
        raise ValueError("width must be at least 1, and min_count at least 2")
    with Scratch(docs.sparkSession, "substrings") as scratch:
        corpus = Corpus(
            docs, scratch, tag=text_hash(), lower=False, block_bytes=block_bytes
        )
        windows = corpus.total(
            partial(_hash_windows, width=width), count=np.add, first_doc=np.minimum
        )
        intervals = corpus.map(
            partial(_find_duplicate_intervals, width=width, min_count=min_count),
            _INTERVALS_SCHEMA,
            windows,
        )
        intervals = materialize(intervals.distinct())

    joined = nest_rows(docs, doc_id=col("doc_id"), text_hash=text_hash()).join(
        intervals, ["doc_id", "text_hash"]
    )
    removed = col("removed")
    n_removed = aggregate(
        removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    text = when(size(removed) == 0, col("row.text")).otherwise(
        _remove_intervals(col("row.text"), removed)
    )
    return unnest_rows(
        joined, text=text, n_words=col("n_words"), n_removed=n_removed, removed=removed
    )


def _hash_windows(block: Block, width: int) -> Occurrences:
    window_counts = np.maximum(block.lengths - width + 1, 0)
    rows = parent_indices(window_counts)
    starts = concat_ranges(block.bounds[:-1], window_counts)
    words = block.words
    return {
        "key": rabin_karp(words, starts, starts + width, _KEY_BASE),
        "route": rabin_karp(words, starts, starts + width, _ROUTE_BASE),
        "count": np.ones(len(rows), np.int8),
        "first_doc": block.doc_ids[rows],
        "row": rows,
        "start": starts,
    }


def _find_duplicate_intervals(
    block: Block, windows: Occurrences, width: int, min_count: int
) -> pa.Table:
    repeated = np.flatnonzero(windows["count"] >= min_count)
    keys, rows, starts, first_docs = (
        windows[name][repeated] for name in ("key", "row", "start", "first_doc")
    )
    duplicate_mask = (first_docs < block.doc_ids[rows]) | is_duplicate(
        hash_with_row(keys, rows)
    )
    rows = rows[duplicate_mask]
    starts = (starts[duplicate_mask] - block.bounds[rows]).astype(np.int32)

    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + width)
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    bounds = np.searchsorted(rows[is_start], np.arange(len(block.doc_ids) + 1))
    removed = build_struct_lists(
        bounds, start=starts[is_start], end=starts[is_end] + width
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text_hash": block.tags,
            "n_words": block.lengths,
            "removed": removed,
        }
    )


def _remove_intervals(text: Column, intervals: Column) -> Column:
    """Return ``text`` without the words covered by ``intervals``."""

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(intervals.end, 0)
        ends = array_append(intervals.start, size(words))
        return concat_ws(
            "",
            flatten(zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))),
        )

    # Bind the words to a lambda argument so the text is split once rather than once per slice.
    return transform(
        array(regexp_extract_all(text, lit(f"{WORD}{WHITESPACE_PATTERN}*"), 0)),
        join_remaining_words,
    )[0]
