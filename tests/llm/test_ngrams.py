import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from emberlake.llm import ngrams
from emberlake.llm.arrays import parent_indices, concat_ranges
from emberlake.llm.substrings import deduplicate_substrings
from emberlake.scratch import Scratch

BLOCK_BYTES = 400


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Return synthetic texts where a third of the words are "the", plus null and empty texts that fill whole blocks."""
    rng = random.Random(0)
    words = ["the"] * 150 + [f"w{i}" for i in range(300)]
    generated = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    return dict(enumerate([*generated, *generated[:5], *[None, ""] * 20]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts.items(), "doc_id long, text string").coalesce(2)


@pytest.mark.parametrize(
    "fan_out", [ngrams.MAX_FAN_OUT, 8, 4], ids=["one hop", "two hops", "three hops"]
)
def test_joins_totals_to_every_occurrence_within_fan_out_limit(
    spark, monkeypatch, docs, texts, fan_out
):
    def extract_words(block):
        doc_ids = block.doc_ids[parent_indices(block.lengths)]
        return {
            "key": block.words,
            "count": np.ones(len(doc_ids), np.int8),
            "first_doc": doc_ids,
            "doc_id": doc_ids,
        }

    def build_occurrence_table(block, block_totals):
        columns = {
            name: block_totals[name] for name in ("doc_id", "count", "first_doc")
        }
        return pa.table({"place": concat_ranges(0, block.lengths), **columns})

    monkeypatch.setattr(ngrams, "MAX_FAN_OUT", fan_out)
    with Scratch(spark, "test") as scratch:
        corpus = ngrams.Corpus(
            docs, scratch, tag=lit(0), lower=False, block_bytes=BLOCK_BYTES
        )
        totals = corpus.total(extract_words, count=np.add, first_doc=np.minimum)
        actual = corpus.map(
            build_occurrence_table,
            "place long, doc_id long, count long, first_doc long",
            totals,
        ).collect()
        overall = totals.overall()
        rows_sent = dict(totals.answers.groupBy("sender").count().collect())

    occurrences = [
        (pos, doc_id, word)
        for doc_id, text in texts.items()
        for pos, word in enumerate((text or "").split())
    ]
    counts = Counter(word for *_, word in occurrences)
    first_docs = {word: doc_id for _, doc_id, word in reversed(occurrences)}
    assert sorted(map(tuple, actual)) == sorted(
        (*location, counts[word], first_docs[word]) for *location, word in occurrences
    )
    assert overall == (len(occurrences), len(counts))
    assert len(rows_sent) > 4**2 and max(rows_sent.values()) <= fan_out


def test_multi_hop_routing_preserves_buckets_selected_by_secondary_hash(
    monkeypatch, as_if_large, docs
):
    single_hop_rows = sorted(
        deduplicate_substrings(docs, width=3, block_bytes=BLOCK_BYTES).collect()
    )
    monkeypatch.setattr(ngrams, "MAX_FAN_OUT", 8)
    assert (
        sorted(deduplicate_substrings(docs, width=3, block_bytes=BLOCK_BYTES).collect())
        == single_hop_rows
    )
    assert any(row.n_removed for row in single_hop_rows)


def test_multi_hop_routing_handles_empty_input(monkeypatch, docs):
    monkeypatch.setattr(ngrams, "MAX_FAN_OUT", 3)
    assert deduplicate_substrings(docs.limit(0)).collect() == []
