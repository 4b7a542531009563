"""Queries that apply the text operators to the tables in a data directory, using production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from emberlake.llm import (
    bm25,
    interpolation,
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    substrings,
    toxicity,
)
from emberlake.llm.words import normalize_whitespace

TOKENIZER, END_ID = "word_bpe_49k.json", 1
REPEAT_WINDOW_WIDTH = 20
TOXICITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Return a predicate that selects the one fold in ``folds`` held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % folds == 2


def production_mix(docs: DataFrame) -> mixing.Mix:
    """Sample 1.5 times the corpus, with source weights cycling through 5, 2, 1 and each document used at most twice."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def production_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces of up to 2,048 tokens, with id checksums. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = packing.tokenize_into_pieces(docs, tokenizer_file, END_ID)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained on the labels of three quarters of the corpus."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    score = col("toxicity")
    prediction_columns = score.alias("score"), (score >= TOXICITY_THRESHOLD).cast(
        "int"
    ).alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(4).alias("held_out"), *prediction_columns, "toxic_word"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six sevenths of the corpus."""
    return interpolation.score_texts(read_table(spark, data_dir), train=~held_out(7))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2,048-token sequences."""
    return packing.pack_pieces(
        production_pieces(read_table(spark, data_dir)).drop("ids")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.build_vector_index(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10, skip_own=True
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten BM25 matches for the full text of each document whose id is divisible by 50."""
    docs = read_table(spark, data_dir)
    queries = docs.filter("doc_id % 50 = 0").select(
        col("doc_id").alias("query_id"), "text"
    )
    return bm25.build_text_index(docs).search(queries, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words :func:`production_mix` samples from each document, along with its source's target."""
    return production_mix(read_table(spark, data_dir)).accounts


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of its remaining text."""
    deduplicated_df = substrings.deduplicate_substrings(
        read_table(spark, data_dir).select("doc_id", "text"), REPEAT_WINDOW_WIDTH
    )
    digest = sha2(normalize_whitespace(col("text")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    clusters_df = jaccard.cluster_near_duplicates(
        read_table(spark, data_dir), width=3, threshold=0.9, count_links=False
    )
    return clusters_df.drop("text_hash")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir)
    predictions_df = language.identify_languages(
        docs.select("doc_id", "text"),
        language.fit_language_model(docs.filter(~held_out(4))),
    )
    return predictions_df.select(
        "doc_id",
        held_out(4).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "lang_spans",
    )
