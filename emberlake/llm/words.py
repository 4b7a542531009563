"""Whitespace tokenization for Spark columns and for Arrow batches within a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    trim,
)

from emberlake.llm.arrays import lengths_to_bounds, slices_by_size

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 4 * 2**20
_ROW_BYTES = 32


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(
        regexp_replace(
            coalesce(text, lit("")),
            rf"[\x09-\x0D]{WHITESPACE_PATTERN}*| {WHITESPACE_PATTERN}+",
            " ",
        )
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into chunks of about ``chunk_bytes`` of ``text`` to bound memory usage.

    An oversized text is never split; it is yielded as its own chunk.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for row_slice in slices_by_size(sizes, chunk_bytes // 8):
            if buffer and buffered_bytes + sizes[row_slice].sum() > chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
    if buffer:
        yield pa.concat_batches(buffer)
    # Python workers are reused, and their memory pools would otherwise retain memory freed by this and earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF and return a struct column. Other columns stay in the JVM."""

    def apply(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            (pa.record_batch({"text": batch}) for batch in texts), chunk_bytes
        ):
            yield func(chunk["text"]).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    return arrow_udf(apply, schema).asNondeterministic()(col("text").cast("string"))


@dataclass
class Words:
    """Dictionary-encoded words of a text batch. ``codes`` index into ``distinct``, so each word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @property
    def bounds(self) -> np.ndarray:
        return lengths_to_bounds(self.lengths)

    def spelled(self) -> str:
        """Join the distinct words with spaces, including a leading and a trailing space."""
        return " ".join(["", *self.distinct.to_numpy(zero_copy_only=False), ""])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )
