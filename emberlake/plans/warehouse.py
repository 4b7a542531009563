"""Register the stored table in the catalog so analysts can query it with SQL."""

import json
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.casts import quoted, sql_text
from emberlake.functions.text import NULL_PARTITION, unescape_path_name
from emberlake.functions.times import parse_day_range
from emberlake.schema import MEASURE_FIELDS
from emberlake.session import with_default_settings
from emberlake.sources.day_folders import DayFolders
from emberlake.sources.day_table import DayTable, Written

WEEKLY_BATTALION_SQL = f"""
    SELECT trunc(incident_day, 'week') AS week_start,
           battalion,
           count(*) AS n_rows,
           count(DISTINCT incident_number) AS n_incidents,
           {", ".join(f"sum({name}) AS {name}" for name in MEASURE_FIELDS)}
    FROM IDENTIFIER(:table)
    WHERE incident_day BETWEEN :first AND :last
    GROUP BY ALL
"""


def publish_table(table: DayTable, table_name: str) -> None:
    """Register ``table`` in the session catalog as an external table, or refresh its existing entry.

    The catalog tracks partitions, so a query lists files only for the days it selects. Each write through ``table``
    refreshes the affected partitions; an application that writes through another instance should publish it too.
    """
    if isinstance(table, DayFolders):
        raise TypeError(
            "a catalog cannot find partitions in bare day folders; compact the store first"
        )
    spark = table.spark
    identifier = ".".join(map(quoted, table_name.split(".")))
    if not spark.catalog.tableExists(identifier):
        table.folder.create()
        partition_keys = ", ".join(table.partition_keys())
        location = sql_text(table.folder.qualified())
        schema_ddl = table.schema.toDDL()
        spark.sql(
            f"CREATE TABLE {identifier} ({schema_ddl}) USING parquet PARTITIONED BY ({partition_keys}) LOCATION {location}"
        )
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {identifier} AS JSON").first()[0]
    )
    if metadata.get("location") != table.folder.qualified():
        raise ValueError(f"the name {table_name} is taken by another table")
    with with_default_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")
    table.after_write[table_name] = partial(_refresh_partitions, table, identifier)


def query_weekly_battalion_totals(
    spark: SparkSession, table_name: str, first: date | str, last: date | str
) -> DataFrame:
    """Query a published table for weekly battalion totals. The dates are bound parameters and prune partitions."""
    first, last = parse_day_range(first, last)
    return spark.sql(
        WEEKLY_BATTALION_SQL, args={"table": table_name, "first": first, "last": last}
    )


def _refresh_partitions(table: DayTable, identifier: str, written: Written) -> None:
    """Refresh catalog partitions for affected days only. The table is external, so dropping one deletes no files."""
    spark = table.spark
    day_folders = {table.folder_name(day) for day in written.days | written.emptied}
    stored_partitions, catalog_partitions = day_folders, set()
    for key in table.partition_keys()[1:]:
        children = (
            (path, name)
            for path in stored_partitions
            for name in table.folder.subfolder(path).names()
        )
        stored_partitions = {
            f"{path}/{name}" for path, name in children if name.startswith(f"{key}=")
        }
    if stored_partitions != day_folders:
        catalog_partitions = {
            path
            for path, in spark.sql(f"SHOW PARTITIONS {identifier}").collect()
            if path.split("/")[0] in day_folders
        }
    if stale_partitions := catalog_partitions - stored_partitions:
        spark.sql(
            f"ALTER TABLE {identifier} DROP IF EXISTS {', '.join(map(_partition_clause, stale_partitions))}"
        )
    if new_partitions := stored_partitions - catalog_partitions:
        spark.sql(
            f"ALTER TABLE {identifier} ADD IF NOT EXISTS {' '.join(map(_partition_clause, new_partitions))}"
        )
    spark.catalog.refreshTable(identifier)


def _partition_clause(path: str) -> str:
    key_values = (segment.split("=", 1) for segment in path.split("/"))
    assignments = (
        f"{key} = {'NULL' if value == NULL_PARTITION else sql_text(unescape_path_name(value))}"
        for key, value in key_values
    )
    return f"PARTITION ({', '.join(assignments)})"
