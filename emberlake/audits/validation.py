"""Flag records with invalid keys, dates, timestamps or locations that would distort reports."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import concat_ws, count_if, expr, find_in_set, lit, when

from emberlake.functions.times import time_of
from emberlake.operators.hints import with_computed
from emberlake.operators.records import is_located, with_partition_keys, with_position
from emberlake.schema import BATTALION, DAY, DISTRICT
from emberlake.scratch import materialize

log = logging.getLogger(__name__)

VALIDATION_RULES = {
    "missing_id": "coalesce(id, '') = ''",
    "repeated_id": "is_repeated",
    "bad_day": f"{DAY} IS NULL",
    "bad_alarm": "alarm IS NULL",
    "time_order": "arrival < alarm OR close < alarm OR close < arrival",
    "missing_district": f"{DISTRICT} IS NULL",
    "missing_battalion": f"{BATTALION} IS NULL",
    "bad_point": "point IS NOT NULL AND NOT is_located",
}


def flag_invalid_records(raw_df: DataFrame) -> DataFrame:
    """Return rows that violate any of the ``VALIDATION_RULES``, listing the violated rules in ``problems``."""
    id_counts_df = raw_df.filter("id <> ''").groupBy("id").count()
    duplicate_ids_df = materialize(
        id_counts_df.filter("count > 1").select("id", lit(True).alias("is_repeated"))
    )
    timestamps = {
        name: time_of(f"{name}_dttm") for name in ("alarm", "arrival", "close")
    }
    violations = concat_ws(
        ",",
        *(when(expr(condition), rule) for rule, condition in VALIDATION_RULES.items()),
    )
    return (
        with_computed(
            with_position(with_partition_keys(raw_df)),
            **timestamps,
            is_located=is_located(),
        )
        .join(duplicate_ids_df, "id", "left")
        .select("id", "incident_date", "alarm_dttm", violations.alias("problems"))
        .filter("problems <> ''")
    )


def write_flagged(raw_df: DataFrame, output_path: str) -> dict[str, int]:
    """Write flagged rows to a new directory for review and return the violation count per rule."""
    observation = Observation()
    rule_counts = [
        count_if(find_in_set(lit(rule), "problems") > 0).alias(rule)
        for rule in VALIDATION_RULES
    ]
    flag_invalid_records(raw_df).hint("rebalance").observe(
        observation, *rule_counts
    ).write.parquet(output_path)
    log.info("rows per rule: %s", observation.get)
    return observation.get
