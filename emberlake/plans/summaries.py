"""Pre-aggregated daily summaries that serve dashboards without scanning the underlying records."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from emberlake.functions.text import normal_address
from emberlake.functions.times import days_in_range, period_start
from emberlake.operators.records import collect_distinct_days
from emberlake.operators.snapshots import (
    get_latest_snapshot_seqs,
    extract_snapshot_records,
)
from emberlake.operators.totals import MEASURES, totals
from emberlake.schema import AREA_KEYS, BATTALION, DAY, build_struct
from emberlake.scratch import Scratch
from emberlake.sources.day_table import Day, DayTable, Written

SUMMARY_SCHEMA = build_struct(
    incident_day=DateType(),
    **dict.fromkeys(AREA_KEYS, StringType()),
    **dict.fromkeys(MEASURES, LongType())
)
SKETCH_SCHEMA = build_struct(
    incident_day=DateType(),
    battalion=StringType(),
    n_rows=LongType(),
    incidents=BinaryType(),
    addresses=BinaryType(),
)
# 2**14 registers take at most 16 KB and give a standard error of 0.8 percent.
SKETCH_LG_CONFIG_K = 14


def write_summary(
    records: DataFrame, summary_table: DayTable, covering: Iterable[Day] = ()
) -> Written:
    """Overwrite district and battalion totals for the days in ``records``, and clear other days in ``covering``."""
    return summary_table.replace_days(totals(records, [DAY, *AREA_KEYS]), covering)


def summarize_range(
    table: DayTable, summary_table: DayTable, first: date | str, last: date | str
) -> Written:
    """Recompute the summary for a date range from the stored records. Run this after reloading those days."""
    return write_summary(
        table.read_range(first, last), summary_table, days_in_range(first, last)
    )


def refresh_summary(snapshots: DataFrame, summary_table: DayTable) -> Written:
    """Recompute each snapshot day's summary from its latest snapshot. No other day is read or written."""
    with Scratch(summary_table.spark, "refresh") as scratch:
        latest_seqs = scratch.keep(get_latest_snapshot_seqs(snapshots))
        snapshot_days = collect_distinct_days(
            latest_seqs.withColumnRenamed("snapshot_day", DAY)
        )
        return write_summary(
            extract_snapshot_records(snapshots, latest_seqs),
            summary_table,
            snapshot_days,
        )


def write_sketches(
    records: DataFrame, sketch_table: DayTable, covering: Iterable[Day] = ()
) -> Written:
    """Write HyperLogLog sketches of incidents and addresses per day and battalion.

    Unlike distinct counts, sketches are mergeable, so they can be rolled up to any period.
    """
    daily_sketches = (
        records.filter(col(DAY).isNotNull())
        .groupBy(DAY, BATTALION)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("incident_number", SKETCH_LG_CONFIG_K).alias("incidents"),
            hll_sketch_agg(normal_address(), SKETCH_LG_CONFIG_K).alias("addresses"),
        )
    )
    return sketch_table.replace_days(daily_sketches, covering)


def estimate_distinct_counts(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Estimate distinct incidents and addresses per period and battalion by merging the daily sketches."""
    periods = create_map(
        *(part for grain in grains for part in (lit(grain), period_start(DAY, grain)))
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", BATTALION)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("incidents")).alias("approx_incidents"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("approx_addresses"),
        )
    )
