"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their
input columns, regardless of column names. Texts are never truncated, and empty input gives empty output. Rows with a
null ``doc_id`` are dropped by every stage except the first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from emberlake.llm import jaccard, language, packing, substrings
from emberlake.llm.frames import nest_rows, unnest_rows
from emberlake.llm.queries import (
    REPEAT_WINDOW_WIDTH,
    production_mix,
    production_pieces,
    read_table,
)
from emberlake.scratch import Scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Low enough to keep text that is split evenly between two languages, which scores about 0.5.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages in the input's ``lang`` column.

    Null and empty texts are dropped. The filter ignores a row's own ``lang``, null or not, so duplicate rows are kept
    or dropped together. If no document has a ``lang``, there are no training labels and any text with a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.uses_script.any():
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(_inputs(docs, "text"), model)
    return unnest_rows(
        scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE), text=col("text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    The smallest ``doc_id`` in each cluster is kept, as are null and empty texts. Identical rows are deduplicated.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that duplicate an earlier 20-word window, and recompute ``n_chars`` if present.

    Texts with no words left are dropped, including null and empty ones. Rows that share a ``doc_id`` are not
    deduplicated against each other.
    """
    deduplicated_df = substrings.deduplicate_substrings(
        _inputs(docs, "doc_id", "text"), REPEAT_WINDOW_WIDTH
    ).filter("n_removed < n_words")
    recomputed_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unnest_rows(deduplicated_df, text=col("text"), **recomputed_columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the production mix, so that each appears zero, one or two times.

    Null and empty texts are never sampled. A null source is its own group, and duplicate rows are separate documents.
    """
    return unnest_rows(
        production_mix(_inputs(docs, "doc_id", "text", "source")).documents,
        text=col("text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence.

    Null or empty text yields only the end token, and duplicate rows are packed once per occurrence.
    """
    return packing.pack_pieces(production_pieces(docs))


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the documents in ``data_dir``, materializing each output as Parquet for the next."""
    docs = read_table(spark, data_dir)
    previous_scratch = None
    for name, stage in stages:
        scratch = Scratch(spark, name)
        docs = scratch.keep(stage(spark, docs, data_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def _inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, nesting the rest in a struct so that its output cannot overwrite them."""
    nested_df = nest_rows(docs, **{name: col(name) for name in columns})
    return nested_df.withColumn("row", col("row").withField("text", lit("")))
