"""Incidents, crews and casualties by time period, district and battalion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, left, lit

from emberlake.functions.casts import blank_to_null
from emberlake.functions.text import extract_code
from emberlake.functions.times import GRAINS, period_start
from emberlake.operators.totals import (
    cube_of,
    rollup_of,
    compute_subtotals,
    totals,
    totals_by_each_key,
)
from emberlake.schema import AREA_KEYS, BATTALION, DAY, DISTRICT
from emberlake.sources.day_table import DayTable

DIMENSIONS = ("period", "district", "battalion")
SUBTOTALS = {"cube": cube_of, "rollup": rollup_of}
BATTALIONS = ("B01", "B02", "B03", "B04", "B05", "B06")


def summarize(
    records: DataFrame,
    by: Sequence[str] = DIMENSIONS,
    grain: str = "month",
    with_totals: str | None = None,
) -> DataFrame:
    """Aggregate the standard measures by any of ``period``, ``district`` and ``battalion``, or by other columns.

    The period column is named after its grain, e.g. ``month_start``. ``with_totals`` adds
    ``cube`` or ``rollup`` subtotals.
    """
    period_column = f"{grain}_start"
    group_keys = [
        {"period": period_column, "district": DISTRICT}.get(name, name) for name in by
    ]
    records_with_period = records.withColumn(period_column, period_start(DAY, grain))
    if with_totals is None:
        return totals(records_with_period, group_keys)
    if with_totals not in SUBTOTALS:
        raise ValueError(
            f"unknown kind of totals {with_totals!r}; choose from {', '.join(SUBTOTALS)}"
        )
    return compute_subtotals(
        records_with_period, group_keys, SUBTOTALS[with_totals](group_keys)
    )


def build_monthly_report(
    table: DayTable, first: date | str, last: date | str
) -> DataFrame:
    """Aggregate the standard measures by month, district and battalion, reading only the requested days."""
    return summarize(table.read_range(first, last))


def aggregate_by_period(
    records: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate the standard measures by period at each grain. Records without a day form a null period."""
    return totals_by_each_key(
        records,
        {grain: period_start(DAY, grain) for grain in grains},
        "grain",
        "period_start",
    )


def aggregate_by_district(records: DataFrame) -> DataFrame:
    """Aggregate the standard measures separately by neighbourhood district and by supervisor district."""
    district_columns = {
        "neighborhood": col(DISTRICT),
        "supervisor": blank_to_null("supervisor_district"),
    }
    return totals_by_each_key(records, district_columns, "district_kind", "district")


def build_dashboard_charts(records: DataFrame) -> DataFrame:
    """Compute the overview dashboard metrics in a single scan, with one row per ``chart`` and ``label``."""
    charts = {
        "headline": lit("all records"),
        "daily_trend": col(DAY).cast("string"),
        "monthly_trend": period_start(DAY, "month").cast("string"),
        "districts": col(DISTRICT),
        "battalions": col(BATTALION),
        "situation_classes": left(extract_code("primary_situation"), lit(1)),
    }
    return totals_by_each_key(records, charts, "chart", "label")


def pivot_by_battalion(
    records: DataFrame, battalions: Sequence[str] = BATTALIONS
) -> DataFrame:
    """Count rows per quarter and district, pivoted by battalion to show which battalions serve each district."""
    battalion = col(BATTALION)
    return records.groupBy(
        period_start(DAY, "quarter").alias("quarter_start"), DISTRICT
    ).agg(
        *(count_if(battalion == name).alias(name.lower()) for name in battalions),
        count_if(battalion.isNull()).alias("n_unknown"),
        count_if(~battalion.isin(*battalions)).alias("n_other"),
        count("*").alias("n_rows"),
    )


def find_restated_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the (month, district, battalion) groups whose row count, personnel or civilian injuries changed."""
    measures = {
        "rows": "1",
        "personnel": "suppression_personnel",
        "injuries": "civilian_injuries",
    }
    combined = before.withColumn("side", lit("before")).unionByName(
        after.withColumn("side", lit("after")), True
    )
    aggregations = [
        expr(
            f"coalesce(sum({value}) FILTER (WHERE side = '{side}'), 0) AS {name}_{side}"
        )
        for name, value in measures.items()
        for side in ("before", "after")
    ]
    has_changed = " OR ".join(f"{name}_before <> {name}_after" for name in measures)
    return (
        combined.groupBy(period_start(DAY, "month").alias("month_start"), *AREA_KEYS)
        .agg(*aggregations)
        .filter(has_changed)
    )
