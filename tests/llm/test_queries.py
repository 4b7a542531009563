"""Validate the production queries on sample data against reference SQL, brute-force results or held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from emberlake.llm import __main__ as command
from emberlake.llm import queries
from emberlake.plain_sql import load_query_sql
from tests.comparing import assert_matches_sql
from tests.llm.test_bm25 import hits_by_brute_force
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_neighbours import nearest_by_brute_force


def table(data_dir: str, name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def join_with_documents(
    query, spark, data_dir: str, folds: int | None = None
) -> pd.DataFrame:
    result = (
        query(spark, data_dir)
        .toPandas()
        .merge(table(data_dir), on="doc_id", validate="one_to_one")
    )
    assert len(result) == len(table(data_dir))
    assert not folds or list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == 2 for doc_id in result.doc_id
    ]
    return result


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.jaccard_components])
def test_query_matches_reference_sql(spark, larger_sample_dir, query):
    assert_matches_sql(
        query(spark, larger_sample_dir),
        load_query_sql("emberlake.llm", query.__name__),
        larger_sample_dir,
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = join_with_documents(queries.toxicity_scores, spark, data_dir, folds=4)
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    eval_df = result[result.held_out].merge(table(data_dir, "labels"), on="doc_id")
    assert (
        eval_df.predicted[eval_df.toxic == 1].mean() >= 0.85
        and eval_df.toxic[eval_df.predicted == 1].mean() >= 0.9
    )


def test_language_identification_accuracy_on_held_out_documents(
    spark, larger_sample_dir
):
    result = join_with_documents(
        queries.predicted_languages, spark, larger_sample_dir, folds=4
    )
    assert (
        result.score.between(0, 1).all()
        and (result.lang_pred == result.lang)[result.held_out].mean() >= 0.97
    )


def test_language_model_outperforms_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    result = join_with_documents(
        queries.language_model_scores, spark, larger_sample_dir, folds=7
    )
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (
        result.base_score[result.held_out].sum()
        < result.score[result.held_out].sum()
        < 0
    )


def test_packed_pieces_cover_every_token_with_little_padding(
    spark, sample_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER))
    docs = table(sample_dir)
    encodings = tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(docs.doc_id, encodings)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, offset in sorted(pieces):
        assert (start, doc_tokens) == (
            token_counts[doc_id],
            len(ids_by_doc[doc_id]),
        ) and offset + length <= 2048
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length].tobytes()
        )
        token_counts[doc_id] += length
    assert (
        token_counts.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_nearest_neighbours_have_high_recall(spark, data_root):
    vectors = np.stack(
        table(data_root / "sf0.1", "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    actual = {
        (hit.query_id, hit.vec_id)
        for hit in queries.nearest_neighbours(spark, data_root / "sf0.1").collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 100)
        for vec_id in nearest_by_brute_force(vectors, query_id)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.97 * len(
        expected
    )


def test_similar_documents_match_brute_force(spark, larger_sample_dir):
    rows = list(table(larger_sample_dir)[["doc_id", "text"]].itertuples(index=False))
    expected = hits_by_brute_force(rows, [row for row in rows if row.doc_id % 50 == 0])
    assert (
        sorted(queries.similar_documents(spark, larger_sample_dir).collect())
        == expected
    )


def test_each_source_is_within_one_document_of_target_size(spark, larger_sample_dir):
    by_source = join_with_documents(
        queries.source_mix, spark, larger_sample_dir
    ).groupby("source")
    sizes = by_source["size"].sum().to_dict()
    targets = compute_reference_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))), 1.5, 2
    )
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max()
    ).all()


def test_cli_writes_named_query_results(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(
        [
            "nearest_neighbours",
            "--data",
            sample_dir,
            "--out",
            str(tmp_path / "hits.parquet"),
        ]
    )
    assert set(table(tmp_path, "hits")["rank"]) == set(range(1, 11))
