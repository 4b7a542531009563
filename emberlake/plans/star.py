"""Star schema: a fact table with date, district and battalion dimensions.

Surrogate keys are derived solely from each dimension row's attributes. Facts therefore need no lookup join, and
keys stay stable across builds as other dimension rows are added or removed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegerType, LongType, StringType

from emberlake.files import Folder
from emberlake.functions.casts import blank_to_null
from emberlake.functions.comparing import row_hash
from emberlake.functions.times import period_start
from emberlake.operators.stacking import append
from emberlake.plans.checks import require_none
from emberlake.schema import (
    BATTALION,
    DAY,
    DISTRICT,
    INTEGER_FIELDS,
    RAW_SCHEMA,
    build_struct,
)
from emberlake.scratch import Scratch
from emberlake.sources.parquet import write_partitioned
from emberlake.sources.staging import StagedWriter

FACT_TABLE = "fact_incident"
# Each dimension's key, followed by its attributes.
DIMENSIONS = {
    "dim_date": ("date_key", DAY, "week_start", "month_start", "quarter_start"),
    "dim_district": ("district_key", DISTRICT, "supervisor_district"),
    "dim_battalion": ("battalion_key", BATTALION),
}
DIMENSION_KEYS = [key for key, *_ in DIMENSIONS.values()]
FACT_SCHEMA = build_struct(
    id=StringType(),
    **dict.fromkeys(DIMENSION_KEYS, LongType()),
    **dict.fromkeys(INTEGER_FIELDS, IntegerType()),
    month_key=LongType(),
)


def build_star_schema(records: DataFrame, root: str) -> None:
    """Write typed records as a star schema under ``root``, replacing any previous build once validation passes.

    ``date_key`` is ``yyyyMMdd``, or 0 for a null day. Facts are partitioned by ``month_key`` (``yyyyMM``).
    """
    spark = records.sparkSession
    keyed_records = records.withColumn(
        "supervisor_district", blank_to_null("supervisor_district")
    ).withColumns(
        {
            "date_key": expr(
                f"coalesce(year({DAY}) * 10000L + month({DAY}) * 100 + day({DAY}), 0)"
            ),
            "district_key": row_hash(
                [RAW_SCHEMA[DISTRICT], RAW_SCHEMA["supervisor_district"]]
            ),
            "battalion_key": row_hash([RAW_SCHEMA[BATTALION]]),
        }
    )
    facts = keyed_records.select(
        "id", *DIMENSION_KEYS, *INTEGER_FIELDS, expr("date_key DIV 100 AS month_key")
    )
    with StagedWriter(Folder(spark, root)).writing() as staging, Scratch(
        spark, "star"
    ) as scratch:
        dimension_rows = scratch.keep(
            keyed_records.select(
                *DIMENSION_KEYS, DAY, DISTRICT, "supervisor_district", BATTALION
            ).distinct()
        )
        dimension_rows = dimension_rows.withColumns(
            {
                f"{grain}_start": period_start(DAY, grain)
                for grain in ("week", "month", "quarter")
            }
        )
        for name, columns in DIMENSIONS.items():
            dimension_rows.select(*columns).distinct().write.parquet(staging / name)
        write_partitioned(facts, staging / FACT_TABLE, ["month_key"])
        validate_star_schema(spark, staging.uri)


def validate_star_schema(spark: SparkSession, root: str) -> None:
    """Raise unless dimension keys are unique and every fact matches a row in each dimension."""
    fact_keys = (
        _read_facts(spark, root)
        .unpivot([], DIMENSION_KEYS, "name", "key")
        .withColumn("members", lit(0))
    )
    dimension_key_dfs = [
        spark.read.parquet(f"{root}/{name}").select(lit(key), key, lit(1))
        for name, (key, *_) in DIMENSIONS.items()
    ]
    match_counts = (
        append([fact_keys, *dimension_key_dfs])
        .groupBy("name", "key")
        .agg(F.sum("members").alias("members"))
    )
    require_none(
        match_counts.filter("members <> 1"), "some keys do not name exactly one member"
    )


def _read_facts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(f"{root}/{FACT_TABLE}")


def read_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Return the fact table joined to its three dimensions."""
    facts = _read_facts(spark, root)
    for name, (key, *_) in DIMENSIONS.items():
        facts = facts.join(spark.read.parquet(f"{root}/{name}"), key)
    return facts
