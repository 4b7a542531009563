"""A Parquet table partitioned by day, with partition-level overwrites."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from emberlake.files import Folder, run_in_parallel
from emberlake.functions.casts import sql_text
from emberlake.functions.text import NULL_PARTITION
from emberlake.functions.times import parse_day, parse_day_range
from emberlake.schema import DAY, STORED_SCHEMA
from emberlake.sources.parquet import empty_frame, read_folders, write_partitioned
from emberlake.sources.staging import StagedWriter

Day = date | None
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Written:
    """The result of a write: the row count, the day partitions written, and the partitions left empty."""

    rows: int = 0
    days: frozenset[Day] = frozenset()
    emptied: frozenset[Day] = frozenset()

    def __add__(self, other: "Written") -> "Written":
        return Written(
            self.rows + other.rows, self.days | other.days, self.emptied | other.emptied
        )

    def __str__(self) -> str:
        non_null_days = self.days - {None}
        date_range = (
            f" from {min(non_null_days)} to {max(non_null_days)}"
            if non_null_days
            else ""
        )
        return f"{self.rows} rows written to {len(self.days)} days{date_range}; {len(self.emptied)} days left empty"


class DayTable:
    """Rows under ``<root>/incident_day=<day>/``, which any engine can read as partitioned Parquet.

    Each of ``sub_keys`` adds a folder level; without them a table keeps the levels that it has. Rows without a
    day form the day ``None``, and each finished day, even an empty one, has a success marker. Every write goes
    through a :class:`Stager`, so it may read the days that it replaces, and can be stopped at any point. Use one
    writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = STORED_SCHEMA,
        sub_keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.stager = StagedWriter(self.folder)
        self.after_write: dict[str, Callable[[Written], None]] = {}
        self._sub_keys = list(sub_keys)

    @staticmethod
    def folder_name(day: Day) -> str:
        """Return the partition directory name for a day."""
        return f"{DAY}={day or NULL_PARTITION}"

    def days(self) -> set[Day]:
        """List the day partitions, including empty ones. Raise ``ValueError`` if any uses a different layout."""
        days = set()
        for name in self.folder.names():
            try:
                day = day_of_folder(name)
            except ValueError:
                continue
            if name != self.folder_name(day):
                raise ValueError(
                    f"{self.folder / name} belongs to a table in another layout"
                )
            days.add(day)
        return days

    def read(self, days: Iterable[Day | str] | None = None) -> DataFrame:
        """Read all rows, or only the given days without listing files in other partitions."""
        requested_days = None if days is None else _parse_days(days)
        return self._read(lambda day: requested_days is None or day in requested_days)

    def read_range(self, start_date: date | str, end_date: date | str) -> DataFrame:
        """Read the partitions from ``start_date`` to ``end_date``, inclusive."""
        start_date, end_date = parse_day_range(start_date, end_date)
        return self._read(lambda day: day is not None and start_date <= day <= end_date)

    def recover(self) -> dict:
        """Complete any interrupted write and return the table metadata. Call this first in a read-modify-write job."""
        return self.stager.recover()

    def partition_keys(self) -> list[str]:
        """Return the partition columns used for writes."""
        sub_keys = self.recover().get("sub_keys", self._sub_keys)
        # Listing the partitions validates that the directory contains no other layout.
        self.days()
        if self._sub_keys and self._sub_keys != sub_keys:
            raise ValueError(
                f"the days of {self.folder.uri} are divided by {sub_keys}, not by {self._sub_keys}"
            )
        return [DAY, *sub_keys]

    def replace_days(
        self,
        df: DataFrame,
        covering: Iterable[Day | str] = (),
        note: Mapping | None = None,
    ) -> Written:
        """Overwrite the day partitions present in ``df`` and truncate any others in ``covering``, in one pass.

        The entries of ``note`` are merged into the table metadata.
        """
        return self._write(df, _parse_days(covering), None, note)

    def replace_day(self, df: DataFrame, day: Day | str) -> Written:
        """Overwrite one day partition with ``df``, regardless of its rows' dates. An empty ``df`` truncates it."""
        (day,) = _parse_days([day])
        return self.replace_days(
            df.withColumn(DAY, lit(day).cast("date")), covering=[day]
        )

    def add_rows(
        self,
        df: DataFrame,
        emptying: Iterable[Day | str] = (),
        note: Mapping | None = None,
    ) -> Written:
        """Truncate the partitions in ``emptying``, then append ``df`` as new files. No files are rewritten."""
        emptying = _parse_days(emptying)
        return self._write(df, emptying, map(self.folder_name, emptying), note)

    def rewrite_files(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        days: Iterable[Day] | None = None,
        note: Mapping | None = None,
    ) -> Written:
        """Rewrite only the files with a row matching ``row_filter``, applying ``transform`` to all their rows.

        Output rows may belong to any partition. If ``days`` is given, only those partitions are searched.
        """
        days_to_scan, day_by_file = (
            self.days() if days is None else self.days() & set(days)
        ), {}
        if days_to_scan:
            df_with_uri = self.read(days_to_scan).withColumn(
                "file_uri", col("_metadata.file_path")
            )
            day_by_file = dict(
                row_filter(df_with_uri).select("file_uri", DAY).distinct().collect()
            )
        df = self.read(day_by_file.values())
        if day_by_file:
            df = df.filter(
                f"_metadata.file_path IN ({', '.join(map(sql_text, day_by_file))})"
            )
        path_depth = len(self.partition_keys()) + 1
        relative_paths = [
            unquote("/".join(uri.split("/")[-path_depth:])) for uri in day_by_file
        ]
        return self._write(transform(df), frozenset(), relative_paths, note)

    def _write(
        self,
        df: DataFrame,
        covering: frozenset[Day],
        paths_to_replace: Iterable[str] | None,
        note: Mapping | None,
    ) -> Written:
        keys = self.partition_keys()
        with self.stager.writing(
            paths_to_replace, {"sub_keys": keys[1:], **(note or {})}
        ) as staging:
            row_count = write_partitioned(
                df.select(self.schema.names), staging.uri, keys
            )
            days = frozenset(
                day_of_folder(name) for name in staging.names() if name.startswith(DAY)
            )
            run_in_parallel(
                staging.write_text,
                [
                    f"{DayTable.folder_name(day)}/{SUCCESS_MARKER}"
                    for day in days | covering
                ],
            )
        result = Written(row_count, days, covering - days)
        for listener in self.after_write.values():
            listener(result)
        return result

    def _read(self, partition_filter: Callable[[Day], bool]) -> DataFrame:
        self.stager.require_finished()
        folders = sorted(
            self.folder / self.folder_name(day)
            for day in self.days()
            if partition_filter(day)
        )
        return self._scan(folders) if folders else empty_frame(self.spark, self.schema)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(
            self.spark, folders, self.schema, basePath=self.folder.uri
        ).select(self.schema.names)


def day_of_folder(name: str) -> Day:
    """Parse the day from a partition directory name in any layout. Raise ``ValueError`` for other names."""
    value = name.removeprefix(f"{DAY}=")
    return None if value in (NULL_PARTITION, "None") else parse_day(value)


def _parse_days(days: Iterable[Day | str]) -> frozenset[Day]:
    return frozenset(None if day is None else parse_day(day) for day in days)
