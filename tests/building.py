"""Builders for small test inputs. All values are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from emberlake.operators.records import typed
from emberlake.schema import DAY
from emberlake.sources.day_table import DayTable
from emberlake.sources.inputs import SCHEMAS

MON, TUE, WED, THU = (date(2024, 1, day) for day in (1, 2, 3, 4))


class Stop(Exception):
    """Simulated failure that interrupts a running job."""


def stop(*_args, **_kwargs):
    raise Stop


def record(record_id: str | None, day: date | None = MON, **fields) -> dict:
    """Build a raw record. Omitted fields are null."""
    return {"id": record_id, "incident_date": day and f"{day}T00:00:00.000", **fields}


def point(*coordinates) -> dict:
    return {
        "type": "Point",
        "coordinates": [None if value is None else str(value) for value in coordinates],
    }


def line(line_id: int, payload: dict | str, hour: int = 0) -> dict:
    """Build a line that landed ``hour`` hours after the start of 2024-01-05."""
    return {
        "line_id": line_id,
        "file_name": f"landed-{hour}.jsonl",
        "landed_at": datetime(2024, 1, 5) + timedelta(hours=hour),
        "payload": payload if isinstance(payload, str) else json.dumps(payload),
    }


def make_snapshot(
    day: date, seq: int, *records: dict, landed_at: datetime = datetime(2024, 1, 5)
) -> list[dict]:
    metadata = {"snapshot_day": day, "snapshot_seq": seq, "landed_at": landed_at}
    return [{**metadata, "record": payload} for payload in records or [None]]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, "source_incidents", records)


def make_typed_df(spark: SparkSession, *records: dict) -> DataFrame:
    return typed(make_raw_df(spark, *records))


def make_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_data_folder(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def ids_by_day(table: DayTable) -> dict[date | None, str]:
    """Return each day partition's sorted ids concatenated into a string. Intended for single-character ids."""
    day_to_ids = {}
    for day, record_id in sorted(
        table.read().select(DAY, "id").collect(), key=lambda row: row.id or "-"
    ):
        day_to_ids[day] = day_to_ids.get(day, "") + (record_id or "-")
    return day_to_ids


def list_data_files(root: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under ``root``."""
    return {str(path.relative_to(root)) for path in Path(root).rglob("*.parquet")}
