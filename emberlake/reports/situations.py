"""Reports on call types and on the causes and outcomes of fires."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    getbit,
    lit,
    row_number,
)

from emberlake.functions.casts import sum_columns
from emberlake.functions.text import extract_code, is_fire
from emberlake.functions.times import period_start
from emberlake.operators.hints import with_computed
from emberlake.schema import DAY, DISTRICT, FLOOR_DAMAGE_FIELDS

FACTOR_FIELDS = (
    "area_of_fire_origin",
    "heat_source",
    "ignition_cause",
    "ignition_factor_primary",
    "item_first_ignited",
)


def find_top_situations(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most common situation codes per month and district, with their share of rows that have a code."""
    window = Window.partitionBy("month_start", DISTRICT)
    return (
        with_computed(records, situation_code=extract_code("primary_situation"))
        .filter("situation_code IS NOT NULL")
        .groupBy(
            period_start(DAY, "month").alias("month_start"), DISTRICT, "situation_code"
        )
        .agg(count("*").alias("n_rows"))
        .select(
            "month_start",
            DISTRICT,
            row_number()
            .over(window.orderBy(desc("n_rows"), "situation_code"))
            .alias("situation_rank"),
            "situation_code",
            "n_rows",
            (col("n_rows") / F.sum("n_rows").over(window)).alias("group_share"),
        )
        .filter(col("situation_rank") <= top_n)
    )


def aggregate_losses_by_cause(records: DataFrame) -> DataFrame:
    """Aggregate fires, casualties and damaged floors by district and ignition cause."""
    return (
        records.filter(is_fire())
        .groupBy(DISTRICT, extract_code("ignition_cause").alias("cause_code"))
        .agg(
            count("*").alias("n_fires"),
            F.sum(sum_columns("fire_fatalities", "civilian_fatalities")).alias(
                "fatalities"
            ),
            F.sum(sum_columns("fire_injuries", "civilian_injuries")).alias("injuries"),
            F.sum(sum_columns(*FLOOR_DAMAGE_FIELDS)).alias("floors_damaged"),
        )
    )


def aggregate_protection_outcomes(records: DataFrame) -> DataFrame:
    """Compute how often fires harmed civilians, by property use and presence of detectors and extinguishing systems."""
    harmful_count = count_if(expr("civilian_injuries > 0 OR civilian_fatalities > 0"))
    return (
        records.filter(is_fire())
        .groupBy(
            extract_code("property_use").alias("property_code"),
            extract_code("detectors_present").alias("detector_code"),
            extract_code("automatic_extinguishing_system_present").alias("system_code"),
        )
        .agg(
            count("*").alias("n_fires"),
            harmful_count.alias("n_harmful"),
            (harmful_count / count("*")).alias("harmful_share"),
            avg("number_of_sprinkler_heads_operating").alias("mean_sprinkler_heads"),
        )
    )


def find_frequent_factor_itemsets(
    records: DataFrame, min_support: float = 0.02
) -> DataFrame:
    """Find all ``field=code`` itemsets from ``FACTOR_FIELDS`` that occur in at least ``min_support`` of all fires.

    A fire has at most five items, so no candidate generation is needed: fires are counted per combination of
    codes, and each combination adds its count to its non-empty subsets (at most 31).
    """
    items = [
        concat(lit(f"{field}="), extract_code(field)).alias(field)
        for field in FACTOR_FIELDS
    ]
    combinations = records.filter(is_fire()).groupBy(*items).count()
    subset = F.filter("items", lambda _, index: getbit("choice", index) == 1)
    return (
        combinations.select(
            "count", array_compact(array(*FACTOR_FIELDS)).alias("items")
        )
        .withColumn(
            "choice", expr("explode(sequence(0, shiftleft(1, size(items)) - 1))")
        )
        .filter("choice > 0")
        .groupBy(subset.alias("subset"))
        .agg(F.sum("count").alias("n_fires"))
        .withColumn("all_fires", combinations.agg(F.sum("count")).scalar())
        .filter(col("n_fires") >= col("all_fires") * lit(Decimal(str(min_support))))
        .selectExpr(
            "array_join(subset, ',') pattern",
            "size(subset) n_items",
            "n_fires",
            "n_fires / all_fires support",
        )
    )
