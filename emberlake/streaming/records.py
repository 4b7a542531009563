"""Record-level streaming ingestion of landed JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from emberlake.functions.comparing import FINGERPRINT_COLUMNS, fingerprint
from emberlake.operators.records import collect_distinct_days, with_day
from emberlake.plans.landing import LANDED_SCHEMA, merge_by_id, set_aside
from emberlake.schema import DAY, RAW_SCHEMA, TEXT_FIELDS, build_struct
from emberlake.scratch import Scratch, materialize
from emberlake.sources.day_table import DayTable, day_of_folder
from emberlake.sources.landed import readable_records, sort_out
from emberlake.streaming.runner import BatchCommitTracker, StreamRun

LATEST_RECORD_SCHEMA = build_struct(LANDED_SCHEMA, n_lines=LongType())
VERDICT_SCHEMA = f"line_id long, id string, {DAY} date, verdict string"


def follow_newest_records(
    lines: DataFrame, table: DayTable, quarantine: DayTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest line for each id into ``table`` as a typed record, with the id's total line count.

    Malformed lines and lines without an id go to ``quarantine``. Streaming state tracks the day partitions each id
    has appeared in, so a batch reads only the partitions for its own ids, plus any that predate the stream.
    """
    records_df = with_day(
        readable_records(lines, ["id", "incident_date"]).filter("id <> ''")
    )
    days_by_id_df = (
        records_df.groupBy("id")
        .agg(collect_set(struct(DAY)).alias("days"))
        .select("days")
    )
    lines_and_days_df = sort_out(lines, need_id=True).unionByName(
        days_by_id_df, allowMissingColumns=True
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark, "lines") as scratch:
            # Even a replayed batch must be fully consumed, or its streaming state is not committed.
            batch_df = scratch.keep(batch_df)
            tracker = BatchCommitTracker(table, batch_id)
            if tracker.is_applied:
                return
            state = tracker.state or {
                "inherited": [table.folder_name(day) for day in table.days()]
            }
            days = collect_distinct_days(batch_df.select(inline("days"))).union(
                map(day_of_folder, state["inherited"])
            )
            set_aside(batch_df, quarantine)
            changes_df = batch_df.filter("days IS NULL AND reason IS NULL").withColumn(
                "n_lines", lit(1)
            )
            merge_by_id(changes_df, table, tracker.note(state), days)

    return run.start(
        lines_and_days_df,
        lambda writer: writer.outputMode("update").foreachBatch(upsert_batch),
    )


def follow_verdicts(
    lines: DataFrame, prior: DataFrame, target: str, run: StreamRun
) -> StreamingQuery:
    """Stream :func:`verdicts` to ``target``. The file sink's commit log gives exactly-once output across restarts."""
    return run.start(
        verdicts(lines, prior),
        lambda writer: writer.format("parquet").option("path", target),
    )


def verdicts(lines: DataFrame, prior: DataFrame) -> DataFrame:
    """Label each line with an id as ``new``, ``unchanged``, ``moved`` or ``corrected`` against raw ``prior`` rows.

    A line is ``moved`` if its id exists only on other days. ``prior`` is materialized once as narrow lookup tables
    with unique join keys, so batches never scan its wide rows and the joins cannot fan out.
    """
    text_fingerprint = fingerprint(RAW_SCHEMA[name] for name in TEXT_FIELDS)
    day_text = coalesce(col(DAY).cast("string"), lit("none")).alias("day_text")
    versions_df = materialize(
        with_day(prior.filter("id <> ''"))
        .select("id", day_text, *text_fingerprint)
        .distinct()
    )
    days_by_id_df = materialize(
        versions_df.groupBy("id").agg(collect_set("day_text").alias("known_days"))
    )
    return (
        with_day(readable_records(lines, TEXT_FIELDS).filter("id <> ''"))
        .select("line_id", "id", DAY, day_text, *text_fingerprint)
        .join(
            versions_df.select(*FINGERPRINT_COLUMNS, lit(True).alias("is_known")),
            list(FINGERPRINT_COLUMNS),
            "left",
        )
        .join(days_by_id_df, "id", "left")
        .selectExpr(
            "line_id",
            "id",
            DAY,
            """CASE WHEN known_days IS NULL THEN 'new'
                    WHEN is_known THEN 'unchanged'
                    WHEN array_contains(known_days, day_text) THEN 'corrected'
                    ELSE 'moved' END AS verdict""",
        )
    )
