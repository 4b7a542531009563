"""Source mixing to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's cumulative
word count, including the document itself, divided by the source's target. Sorting by that time interleaves the queues
so that every contiguous range of the mix has the target proportions. The mix is then truncated at the budget.

Only narrow rows are sorted, and every running sum is range-partitioned, so neither a very large source nor a very
large number of sources ends up in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
    zeroifnull,
)

from emberlake.llm.frames import nest_rows, deduplicate_by_key, text_hash, unnest_rows
from emberlake.llm.words import word_count
from emberlake.operators.running import with_prefix_sums
from emberlake.scratch import Scratch, materialize


@dataclass(frozen=True)
class Mix:
    """The sampled documents of a mix and their sampling statistics.

    ``documents`` has one row per occurrence of a document: all its columns, then zero-based ``epoch`` and
    ``mix_position``, which replace any existing columns with those names. ``accounts`` has one row per input row:
    ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target`` and ``taken`` (the number of words
    sampled from the document, including repeats).
    """

    documents: DataFrame
    accounts: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Sample whole documents in proportion to ``weights``, up to ``budget`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns. No document is used more than ``max_epochs`` times: each source's
    target is capped accordingly, and the excess is redistributed to the other sources by weight. The mix is
    deterministic for a given ``seed``.

    A null source is treated as a regular source, and sources without a positive weight are not sampled. A null or empty
    text has size 0 and is never sampled. Duplicate rows are separate documents, and ties in finish time are broken by
    the shuffled order. Rows with a null ``doc_id`` are dropped. Empty input produces an empty mix.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    docs = docs.filter(col("doc_id").isNotNull())
    join_keys = {"doc_id": col("doc_id"), "content": xxhash64(text_hash(), "source")}
    doc_sizes = nest_rows(
        docs, **join_keys, source=col("source"), size=word_count(col("text"))
    ).drop("row")
    doc_sizes = materialize(
        doc_sizes.withColumn("serial", monotonically_increasing_id())
    )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        targets, word_budget = _compute_source_targets(
            doc_sizes, weights, budget, max_epochs, scratch
        )
        doc_sizes = doc_sizes.join(targets, col("source").eqNullSafe(col("name")))
        schedule = materialize(
            _schedule_documents(doc_sizes, word_budget, max_epochs, seed, scratch)
        )

    sampled_words = schedule.groupBy("serial").agg(F.sum("size").alias("taken"))
    sampling_stats = doc_sizes.join(sampled_words, "serial", "left").withColumn(
        "taken", zeroifnull("taken")
    )
    sampled_docs = deduplicate_by_key(nest_rows(docs, **join_keys), *join_keys).join(
        schedule, list(join_keys)
    )
    return Mix(
        unnest_rows(sampled_docs, epoch=col("epoch"), mix_position=col("position")),
        sampling_stats.select("doc_id", "size", "source_size", "target", "taken"),
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = with_prefix_sums(
        sources,
        Scratch(docs.sparkSession, "sources"),
        ["unnamed", "source"],
        rank=lit(1),
    )
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    scratch: Scratch,
) -> tuple[DataFrame, float]:
    """Return each source's ``name``, ``source_size`` and ``target``, along with the total budget in words.

    Targets are allocated by water-filling: each is ``min(cap, weight * level)``, with one level shared by all sources.
    With sources sorted by ``cap / weight``, capping the first k gives a lower bound on the level, and the largest of
    these bounds is the level itself.
    """
    # Use decimals so that the sum does not depend on row order.
    weight = F.sum(greatest(col("weight").try_cast("decimal(28, 12)"), lit(0))).alias(
        "weight"
    )
    weights = weights.groupBy(col("source").alias("name")).agg(weight)
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.keep(
        sizes.join(weights, col("source").eqNullSafe(col("name")), "left").drop("name")
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    word_budget = budget * (total_words or 0)
    cap = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    weighted = sources.filter("weight > 0").withColumn("fills_at", cap / weight)
    weighted = with_prefix_sums(
        weighted,
        scratch,
        ["fills_at", "source"],
        capped=cap,
        capped_weight=col("weight"),
    )
    uncapped_weight = (lit(total_weight) - col("capped_weight")).cast("double")
    (level,) = weighted.agg(
        F.max((word_budget - col("capped")) / uncapped_weight)
    ).first()
    target = least(cap, zeroifnull(weight) * (level or 0.0)).alias("target")
    return (
        materialize(sources.select(col("source").alias("name"), "source_size", target)),
        word_budget,
    )


def _schedule_documents(
    doc_sizes: DataFrame,
    word_budget: float,
    max_epochs: int,
    seed: int,
    scratch: Scratch,
) -> DataFrame:
    queues = (
        doc_sizes.filter("size > 0 AND target > 0")
        .select("serial", "doc_id", "content", "source", "size", "target")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "content"))
    )
    size = col("size")
    queues = with_prefix_sums(
        queues, scratch, ["epoch", "draw", "serial"], ["source"], queued=size
    )
    finish_times = queues.withColumn(
        "finish", (col("queued") + size) / col("target")
    ).drop("source", "queued", "target")
    mixed = with_prefix_sums(
        finish_times,
        scratch,
        ["finish", "draw", "serial"],
        words_before=size,
        position=lit(1),
    )
    return mixed.filter(col("words_before") + size <= word_budget).drop(
        "finish", "draw", "words_before"
    )
