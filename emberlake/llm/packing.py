"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are tokenized and split into pieces that fit in a sequence. Only the histogram of piece lengths is collected
to the driver, which builds a plan of packing patterns and their counts. The n-th piece of each length is then assigned
to the plan's n-th slot for that length. Token ids are stored as little-endian unsigned 32-bit integers.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from emberlake.llm import arrays
from emberlake.llm.frames import nest_rows, select_texts_with_id, unnest_rows
from emberlake.llm.words import Words, iter_text_chunks
from emberlake.operators.running import with_prefix_sums
from emberlake.scratch import Scratch, materialize

# Run-length encoded (piece length, piece count) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]

TOKEN_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
]
_CACHED_WORDS, _WORDS_PER_CALL = 500_000, 128


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``. Null or empty text yields only ``end_id``. Duplicate rows each produce their own pieces, rows with a null
    ``doc_id`` are dropped, and other columns are ignored. ``tokenizer_file`` is a JSON file from the ``tokenizers``
    library and is only needed on the driver.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(broadcast_tokenizer.value)
        for chunk in iter_text_chunks(batches):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            pieces_per_doc = -(-token_counts // max_length)
            rows = arrays.parent_indices(pieces_per_doc)
            starts = arrays.concat_ranges(0, pieces_per_doc) * max_length
            lengths = np.minimum(token_counts[rows] - starts, max_length)
            metadata = dict(
                doc_id=chunk["doc_id"].take(rows),
                start=starts,
                length=lengths,
                doc_tokens=token_counts[rows],
            )
            yield pa.record_batch(
                metadata
                | {"ids": arrays.pack_lists(ids, arrays.lengths_to_bounds(lengths))}
            )

    return select_texts_with_id(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, max_length: int = 2048, seed: int = 0) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within it, overwriting those columns if present.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``max_length``; any other length raises ``ValueError``.
    Pieces of equal length are ranked in a pseudorandom order set by ``seed``, so reruns are deterministic. Ranking
    uses a narrow projection, so the remaining columns, such as the token ids, are shuffled only once.
    """
    spark = pieces.sparkSession
    keys = {"length": col("length"), "draw": xxhash64(lit(seed), "doc_id", "start")}
    staged_df = nest_rows(pieces, **keys, serial=monotonically_increasing_id())
    staged_df = Scratch(spark, "pieces").keep(
        staged_df, **arrays.LARGE_ROW_WRITE_OPTIONS
    )
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )

    slots = np.array(
        list(_iter_slots(shortest_pack_first(histogram, max_length))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = spark.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))
    with Scratch(spark, "packing") as scratch:
        ranked_df = with_prefix_sums(
            staged_df.drop("row"), scratch, ["draw", "serial"], ["length"], rank=lit(1)
        )
        assignments_df = ranked_df.join(broadcast(slots), "length").filter(
            "first_rank <= rank AND rank < end_rank"
        )
        sequence_id_expr = (
            "first_sequence + (rank - first_rank) div times AS sequence_id"
        )
        assignments_df = assignments_df.selectExpr(
            "serial",
            sequence_id_expr,
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
        assignments_df = materialize(assignments_df)
    return unnest_rows(
        staged_df.join(assignments_df, "serial"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def build_sequences(
    packed: DataFrame, pad_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    A sequence is padded to ``max_length`` unless its length is a power of two, which accelerators accept unpadded.
    """
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("used") == 1, col("used")).otherwise(max_length).cast("int")
    )
    padded_ids = rpad(
        ids,
        padded_length * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    piece_columns = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    sequences_df = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("used")
    )
    return sequences_df.select("sequence_id", padded_ids.alias("ids"), *piece_columns)


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that exactly cover the pieces in a length histogram.

    Lengths are placed longest first, each into the packs with the most remaining capacity. Pieces that do not fit go
    into new packs, each filled with as many as it can hold. Each length adds at most two patterns, so the plan's size
    depends only on ``max_length``, not on the number of pieces.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def push_packs(used_tokens: int, pattern: Pattern, count: int) -> None:
        if count:
            heapq.heappush(packs, (used_tokens, pattern, count))

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and packs and packs[0][0] + length <= max_length:
            used_tokens, pattern, count = heapq.heappop(packs)
            n_extended = min(count, n_unassigned)
            runs = dict(pattern)
            push_packs(used_tokens, pattern, count - n_extended)
            push_packs(
                used_tokens + length,
                tuple((runs | {length: runs.get(length, 0) + 1}).items()),
                n_extended,
            )
            n_unassigned -= n_extended
        n_full_packs, remainder = divmod(n_unassigned, max_length // length)
        for n_pieces, count in (
            (max_length // length, n_full_packs),
            (remainder, min(remainder, 1)),
        ):
            push_packs(n_pieces * length, ((length, n_pieces),), count)
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _iter_slots(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """For each run in each pattern, yield the rank range of its pieces and the first piece's sequence and offset."""
    next_ranks, sequence_id = {}, 0
    for pattern, count in plan:
        offset = 0
        for length, n_pieces in pattern:
            first_rank = next_ranks.get(length, 0)
            next_ranks[length] = first_rank + n_pieces * count
            yield length, first_rank, next_ranks[length], n_pieces, sequence_id, offset
            offset += length * n_pieces
        sequence_id += count


class _Encoder:
    """A tokenizer wrapper that caches token ids per word to avoid redundant work.

    If the tokenizer encodes words independently, each distinct word is encoded once. If it is also case-insensitive
    and splits off punctuation, "Word," is encoded as "word" and ",". Both properties are detected with probe strings.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._cache: dict[str, bytes] = {}
        probe = " It's one of the  words,\tin 12 3\n\nlines .\r\n\x0b\x0c\N{COMBINING ACUTE ACCENT}e "
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        self._by_stem = self._ids("Word, Façade. Xyzzy") == self._ids(
            "word , façade . xyzzy"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text or ""), TOKEN_DTYPE)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), arrays.lengths_to_bounds(
                [len(ids) for ids in encoded]
            )
        words = Words.of(texts)
        can_normalize = pc.and_(
            pc.match_substring_regex(words.distinct, r"^[A-Z]?\p{Ll}+[.,]?$"),
            self._by_stem,
        )
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(words.distinct), ".", " ."), ",", " ,"
        )
        pretokens = Words.of(pc.if_else(can_normalize, normalized, words.distinct))
        ids, bounds = arrays.unpack_lists(
            self._word_ids(pretokens.distinct.to_numpy(zero_copy_only=False).tolist()),
            TOKEN_DTYPE,
        )
        for level in (pretokens, words):
            token_counts = np.diff(bounds)[level.codes]
            ids, bounds = (
                ids[arrays.concat_ranges(bounds[level.codes], token_counts)],
                arrays.lengths_to_bounds(token_counts)[level.bounds],
            )
        return ids, bounds

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: list[str]) -> pa.Array:
        if len(self._cache) > _CACHED_WORDS:
            self._cache.clear()
        uncached = [word for word in words if word not in self._cache]
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            batch = uncached[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * TOKEN_DTYPE.itemsize
            )
            self._cache.update(
                zip(
                    batch,
                    (ids[begin:end] for begin, end in pairwise(byte_offsets.tolist())),
                )
            )
        return pa.array([self._cache[word] for word in words], pa.binary())
