import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from emberlake.llm.packing import (
    TOKEN_DTYPE,
    pack_pieces,
    build_sequences,
    shortest_pack_first,
    tokenize_into_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicates,
    with_clashing_columns,
)

EDGE_CASE_WORDS = [
    "It's",
    "'S",
    "Word.",
    "word,",
    "Word..",
    "WORD",
    "İstanbul",
    "ΟΔΟΣ",
    "Straße,",
    "J̌x",
    "́e",
    "a\xa0b",
]
EDGE_CASE_WORDS += [
    "<|endoftext|>",
    "<|Endoftext|>",
    "12.5",
    "漢字",
    "😀.",
    "x\x1fy",
    "A",
    "Aſ.",
]


def decode_token_ids(token_bytes: bytes) -> list[int]:
    return np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()


def compute_reference_bin_loads(
    histogram: dict[int, int], max_length: int
) -> list[int]:
    loads = [0]
    for length in sorted(Counter(histogram).elements(), reverse=True):
        loads = sorted(
            [loads[0] + length, *loads[1:]]
            if loads[0] + length <= max_length
            else [length, *loads]
        )
    return [load for load in loads if load]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_shortest_pack_first_matches_reference_implementation(histogram):
    plan = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern, count in plan:
        packed_counts.update({length: repeats * count for length, repeats in pattern})
    loads = [
        sum(length * repeats for length, repeats in pattern)
        for pattern, count in plan
        for _ in range(count)
    ]
    assert packed_counts == histogram and sorted(loads) == compute_reference_bin_loads(
        histogram, 32
    )
    assert len(plan) <= 2 * len(histogram)


def test_trillion_equal_length_pieces_use_one_packing_pattern():
    assert shortest_pack_first({512: 10**12}, 2048) == [(((512, 4),), 10**12 // 4)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, tokenizer_dir, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    texts = [
        "".join(
            rng.choices([*EDGE_CASE_WORDS, *" \t\n\r\x0b\x0c" * 3], k=rng.randrange(80))
        )
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "A long text. " * 30_000]
    pieces = tokenize_into_pieces(
        documents(spark, enumerate(texts)),
        str(tokenizer_dir / name),
        end_id=1,
        max_length=64,
    )
    ids_by_doc, token_counts = defaultdict(list), {}
    for piece in sorted(pieces.collect()):
        assert (piece.start, piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(decode_token_ids(piece.ids)),
        ) and piece.length <= 64
        ids_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
        token_counts[piece.doc_id] = piece.doc_tokens
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (ids_by_doc[doc_id], token_counts[doc_id]) == (expected, len(expected))


def test_sequences_contain_every_piece_without_gaps(spark, tokenizer_dir):
    rows = [row for row in generate_near_duplicates(seed=1) if len(row[1] or "") < 1000]
    docs = with_clashing_columns(
        documents(spark, [*rows, *rows[:30], (None, "no id")]), "ids", "length"
    )
    pieces = tokenize_into_pieces(
        docs, str(tokenizer_dir / "word_bpe_49k.json"), end_id=1, max_length=64
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces, "offset", "serial", "rank"), max_length=64
    )
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, 0, 64).collect()
    }
    packed_rows = packed_df.collect()
    assert sorted(piece[:5] for piece in packed_rows) == sorted(pieces.collect())
    assert Counter(piece.doc_id for piece in packed_rows if not piece.start) == Counter(
        row[0] for row in rows + rows[:30]
    )

    token_counts = Counter()
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert (
            piece.offset == token_counts[piece.sequence_id] and piece.serial == "extra"
        )
        token_counts[piece.sequence_id] += piece.length
        assert decode_token_ids(sequences[piece.sequence_id].ids)[
            piece.offset : token_counts[piece.sequence_id]
        ] == decode_token_ids(piece.ids)
    assert sorted(token_counts) == list(
        range(len(token_counts))
    ) and token_counts.total() > 0.95 * 64 * len(token_counts)
    for sequence_id, length in token_counts.items():
        assert decode_token_ids(sequences[sequence_id].ids)[length:] == [0] * (
            64 - length if length.bit_count() > 1 else 0
        )


@pytest.mark.usefixtures("as_if_large")
def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 16).otherwise(col("id") % 15 + 1).alias("length")
    pieces = spark.range(30_000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length
    )
    first, second = (
        sorted(pack_pieces(df, 16).collect()) for df in (pieces, pieces.repartition(5))
    )
    assert (
        first == second
        and len({(piece.sequence_id, piece.offset) for piece in first}) == 30_000
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            documents(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, start long, length long",
            ),
            8,
        )


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    pieces = tokenize_into_pieces(
        documents(spark, []), str(tokenizer_dir / "word_bpe_49k.json"), end_id=1
    )
    assert build_sequences(pack_pieces(pieces), pad_id=0).collect() == []
