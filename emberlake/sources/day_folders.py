"""The nested partition layout: ``<root>/<day>/incident_date=.../neighborhood_district=.../battalion=.../``."""

import re
from collections.abc import Iterable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from emberlake.operators.records import with_day
from emberlake.operators.stacking import append
from emberlake.schema import AREA_KEYS
from emberlake.sources.day_table import Day, DayTable, day_of_folder
from emberlake.sources.open_store import get_input_files, with_partition_columns
from emberlake.sources.parquet import empty_frame, read_folders
from emberlake.sources.staging import StagedWriter

PATH_KEYS = ("incident_date", *AREA_KEYS)
_REGULAR_PATH = re.compile(
    "[^/=]+" + "".join(f"/{key}=[^/]+" for key in PATH_KEYS) + "/[^/]+"
)


class DayFolders(DayTable):
    """A day-partitioned table for dashboards and tools that expect day directories without a ``key=`` prefix."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, sub_keys=PATH_KEYS)
        self.stager = StagedWriter(self.folder, lambda name: str(day_of_folder(name)))

    @staticmethod
    def folder_name(day: Day) -> str:
        """Return a day's directory name. Null days use ``None``, as readers skip bare names that start with ``_``."""
        return str(day)

    def read(self, days: Iterable[Day | str] | None = None) -> DataFrame:
        """Read typed records for the given days, or from every Parquet file under the root at any depth."""
        if days is not None or not self.folder.exists():
            return super().read(days)
        self.stager.require_finished()
        return self._scan([self.folder.uri])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read with partition discovery, which lists a regular layout once, prunes partitions and has no per-row cost.

        Discovery skips or rejects files at other depths, so days with such files parse their keys from each row's path.
        """
        discovered_df = self._discovered(folders)
        paths = get_input_files(discovered_df, self.folder) if discovered_df else []
        if paths and all(map(_REGULAR_PATH.fullmatch, paths)):
            return with_day(discovered_df).select(self.schema.names)

        if not any(map(_REGULAR_PATH.fullmatch, paths)):
            paths = get_input_files(self._files(folders), self.folder)
        top_level_globs = {
            path: self.folder.as_pattern(path.partition("/")[0]) for path in paths
        }
        irregular_globs = {
            glob
            for path, glob in top_level_globs.items()
            if not _REGULAR_PATH.fullmatch(path)
        }
        dfs = [empty_frame(self.spark, self.schema)]
        if irregular_globs:
            dfs.append(self._with_path_keys(irregular_globs))
        if regular_globs := set(top_level_globs.values()) - irregular_globs:
            dfs.append(
                self._discovered(sorted(regular_globs))
                or self._with_path_keys(regular_globs)
            )
        return with_day(append(dfs, by_name=True))

    def _discovered(self, folders: Sequence[str]) -> DataFrame | None:
        try:
            return read_folders(
                self.spark, folders, self.schema, ignoreInvalidPartitionPaths=True
            )
        except SparkRuntimeException as error:
            if error.getCondition() != "CONFLICTING_PARTITION_COLUMN_NAMES":
                raise
            return None

    def _files(self, folders: Iterable[str]) -> DataFrame:
        return read_folders(
            self.spark, sorted(folders), self.schema, recursiveFileLookup=True
        )

    def _with_path_keys(self, folders: Iterable[str]) -> DataFrame:
        return with_partition_columns(self._files(folders), self.folder, PATH_KEYS)
