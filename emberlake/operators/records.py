"""Convert raw feed records to typed records, and provide common filters and projections."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from emberlake.functions.casts import blank_to_null, finite_double, lenient_int
from emberlake.functions.geo import coordinate
from emberlake.functions.json_text import parse_json_object
from emberlake.functions.times import day_of, parse_day
from emberlake.operators.hints import with_computed
from emberlake.schema import (
    AREA_KEYS,
    DAY,
    INTEGER_FIELDS,
    RAW_SCHEMA,
    RECORD_FIELDS,
    TEXT_FIELDS,
)


def parse_records(
    lines: DataFrame,
    json_column: str,
    fields: Sequence[str] = RECORD_FIELDS,
    is_plain: Column | None = None,
) -> DataFrame:
    """Parse ``json_column`` into a ``record`` struct of raw ``fields``, or null if it is not one valid JSON object.

    ``is_plain`` flags values that have already been validated; see :func:`parse_json_object`.
    """
    schema = StructType([RAW_SCHEMA[name] for name in fields])
    return with_computed(
        lines, record=parse_json_object(col(json_column), schema, is_plain)
    )


def cast_integers(
    records: DataFrame, fields: Iterable[str] = INTEGER_FIELDS
) -> DataFrame:
    """Cast string fields to integers with :func:`lenient_int`, preserving column names and order."""
    return records.withColumns({name: lenient_int(name) for name in fields})


def with_day(records: DataFrame) -> DataFrame:
    """Add ``incident_day``, the key by which records are stored and overwritten."""
    return records.withColumn(DAY, day_of())


def with_partition_keys(raw: DataFrame) -> DataFrame:
    """Add the incident day and normalize empty district and battalion values to null.

    Partition directories cannot distinguish empty strings from null, so this keeps results independent of the layout.
    """
    return with_day(raw).withColumns({name: blank_to_null(name) for name in AREA_KEYS})


def typed(raw: DataFrame) -> DataFrame:
    """Convert raw records to the storage schema. Extra columns pass through unchanged."""
    return cast_integers(with_partition_keys(raw))


def filter_days(records: DataFrame, days: Iterable[date | str | None]) -> DataFrame:
    """Filter records to the given days. Records with a null day match only if ``days`` includes ``None``."""
    days = set(days)
    days_sql = ", ".join(
        f"DATE'{parse_day(day)}'" for day in sorted(days - {None}, key=str)
    )
    predicates = [
        f"{DAY} IN ({days_sql})" if days_sql else "false",
        f"{DAY} IS NULL" if None in days else "false",
    ]
    return records.filter(" OR ".join(predicates))


def count_rows_per_day(records: DataFrame) -> DataFrame:
    """Return the row count ``n_rows`` for each day, including the null day."""
    return records.groupBy(DAY).agg(count("*").alias("n_rows"))


def collect_distinct_days(records: DataFrame) -> set[date | None]:
    """Collect the distinct days to the driver. The result size is bounded by the date range, not the row count."""
    return {day for day, in records.select(DAY).distinct().collect()}


def located(records: DataFrame) -> DataFrame:
    """Add ``longitude`` and ``latitude``, and keep only records that satisfy :func:`is_located`."""
    return with_position(records).filter(is_located())


def with_position(records: DataFrame) -> DataFrame:
    """Add numeric ``longitude`` and ``latitude`` columns from the point's first two coordinates."""
    return with_computed(
        records,
        longitude=finite_double(coordinate(0)),
        latitude=finite_double(coordinate(1)),
    )


def is_located() -> Column:
    """Check that a :func:`with_position` record has exactly two coordinates, which are in range and not ``0, 0``."""
    return expr(
        """coalesce(size(point.coordinates) = 2 AND abs(longitude) <= 180 AND abs(latitude) <= 90
                    AND (longitude <> 0 OR latitude <> 0), false)"""
    )


def point_columns(numeric: bool = False) -> list[Column]:
    """Return ``point_type``, ``longitude`` and ``latitude`` columns. Coordinates are strings unless ``numeric``."""
    longitude, latitude = (
        finite_double(coordinate(i)) if numeric else coordinate(i) for i in (0, 1)
    )
    return [
        col("point.type").alias("point_type"),
        longitude.alias("longitude"),
        latitude.alias("latitude"),
    ]


def flatten_records(
    records: DataFrame, *leading_columns: str, numeric_point: bool = False
) -> DataFrame:
    """Flatten records for review and for tools that cannot display structs.

    The output contains ``leading_columns``, the record's keys, three point columns, and ``record_text``:
    all non-point fields in schema order, delimited by ``|``, with ``~`` for null.
    """
    values_sql = ", ".join(f"string({name})" for name in TEXT_FIELDS)
    return records.select(
        *leading_columns,
        "id",
        "incident_number",
        *AREA_KEYS,
        *point_columns(numeric_point),
        expr(f"array_join(array({values_sql}), '|', '~')").alias("record_text"),
    )
