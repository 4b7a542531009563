"""Staged partition writes: write new files to a staging directory, then move them into the table.

Spark's save modes are not sufficient. Static overwrite clears the target before the new rows exist. Dynamic
overwrite replaces only the leaf partitions present in the new data, so a district that no longer appears in a day
keeps its stale rows. If either is interrupted, the rows that a merge was reading are lost.

Here a write is committed once its plan is recorded in ``begun.json``. A failure before that leaves the table
unchanged; after that, the next job completes the moves. The driver only renames whole directories, where that takes a
single call. File-by-file moves, which include all moves on an object store, run on the executors.

Stored rows are never deleted: replaced data is archived under ``replaced/`` in the journal, where it can be read as a
table to audit or roll back a load. The journal is a sibling of the root, so the root contains only table files.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, substring_index

from emberlake.files import Folder, run_in_parallel
from emberlake.scratch import Scratch
from emberlake.sources.objects import list_objects, move_files

# Each marker file stores the plan of the latest write to reach that phase.
_BEGUN_MARKER = "begun.json"
_CLEARED_MARKER = "cleared.json"
_FINISHED_MARKER = "finished.json"
# Stores that implement a move as a copy. Elsewhere, except on mounted file systems, it is a call to a single name node.
OBJECT_STORE_SCHEMES = {"s3", "s3a", "s3n", "gs"}


class UnfinishedWriteError(RuntimeError):
    """Raised when a write's file moves are still in progress or were interrupted."""


class StagedWriter:
    """Performs staged writes to ``root``, one at a time, with a journal in ``<root>_writes``.

    ``name_in_root`` maps a staged directory name to its final name under ``root``.
    """

    def __init__(self, root: Folder, name_in_root: Callable[[str], str] = str):
        self.root = root
        self.journal = Folder(root.spark, f"{root.qualified()}_writes")
        self.name_in_root = name_in_root

    @contextmanager
    def writing(
        self,
        replace_paths: Iterable[str] | None = None,
        metadata: Mapping | None = None,
    ) -> Iterator[Folder]:
        """Yield a staging directory and commit its contents to the table if the block succeeds.

        Files and directories in ``replace_paths`` are archived first; the default is the staged entries' target paths.
        ``metadata`` is committed together with the rows, and is returned by :meth:`recover`.
        """
        merged_metadata = {**self.recover(), **(metadata or {})}
        staging = Scratch(self.root.spark, _timestamp(), within=self.journal / "staged")
        try:
            yield staging
        except Exception:
            staging.discard()
            raise
        paths = (
            self._staged_names(staging).values()
            if replace_paths is None
            else replace_paths
        )
        plan = {
            "write": staging.name,
            "replacing": sorted(self._in_root(paths)),
            "notes": merged_metadata,
        }
        self.journal.write_json(_BEGUN_MARKER, plan)
        self._finish(plan)
        staging.discard()

    def recover(self) -> dict:
        """Complete any interrupted write and return the accumulated commit metadata."""
        if self.root.exists("_writes"):
            # Migrate the journal from its legacy location inside the root.
            legacy_journal = self.root.subfolder("_writes")
            _move(
                legacy_journal,
                self.journal,
                {name: name for name in legacy_journal.names()},
            )
        plan, is_finished = self._last_plan()
        if not is_finished:
            self._finish(plan)
        return plan.get("notes", {})

    def notes(self) -> dict:
        """Return the accumulated commit metadata for readers. Raise if the last write is only partially applied."""
        plan, is_finished = self._last_plan()
        if not is_finished:
            raise UnfinishedWriteError(
                f"{self.root.uri} is amid write {plan['write']}; wait for it or run it again"
            )
        return plan.get("notes", {})

    def require_finished(self) -> None:
        self.notes()

    def expired(self, retention: timedelta) -> DataFrame:
        """List each archived ``folder`` older than ``retention``, with its ``n_files`` and ``total_bytes``.

        No job reads these directories, so the store's owner can safely delete them at any time.
        """
        archive_path = self.journal / "replaced"
        archived_at = substring_index("object_name", "/", 1)
        return (
            list_objects(self.root.spark, archive_path)
            .filter(
                archived_at.rlike(r"^\d{8}T\d{12}$")
                & (archived_at < _timestamp(retention))
            )
            .groupBy(concat(lit(f"{archive_path}/"), archived_at).alias("folder"))
            .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
        )

    def _last_plan(self) -> tuple[dict, bool]:
        begun_plan = self.journal.read_json(_BEGUN_MARKER)
        finished_plan = self.journal.read_json(_FINISHED_MARKER)
        return (
            (begun_plan, False)
            if begun_plan and begun_plan != finished_plan
            else (finished_plan, True)
        )

    def _finish(self, plan: dict) -> None:
        """Apply a plan. New files move in only after all old ones are marked as archived, so retries never mix them up."""
        if plan["replacing"] and self.journal.read_json(_CLEARED_MARKER) != plan:
            archive_dir = self.journal.subfolder(f"replaced/{_timestamp()}")
            _move(
                self.root,
                archive_dir,
                {name: name for name in self._in_root(plan["replacing"])},
            )
            self.journal.write_json(_CLEARED_MARKER, plan)
        staging = self.journal.subfolder(f"staged/{plan['write']}")
        _move(staging, self.root, self._staged_names(staging))
        self.journal.write_json(_FINISHED_MARKER, plan)

    def _in_root(self, paths: Iterable[str]) -> set[str]:
        existing_names = set(self.root.names())
        return {path for path in paths if path.partition("/")[0] in existing_names}

    def _staged_names(self, staging: Folder) -> dict[str, str]:
        return {
            name: self.name_in_root(name)
            for name in staging.names()
            if not name.startswith(("_", "."))
        }


def _move(source: Folder, target: Folder, path_mapping: Mapping[str, str]) -> None:
    """Move each ``source / old`` that still exists to ``target / new``, merging into existing directories."""
    target.create()
    scheme = target.qualified().partition(":")[0]
    existing_names = set(target.names())
    per_file_moves = {
        old: new
        for old, new in path_mapping.items()
        if "/" in old or new in existing_names
    }
    executor_moves = (
        path_mapping
        if scheme in OBJECT_STORE_SCHEMES
        else per_file_moves if scheme == "file" else {}
    )
    if executor_moves:
        move_files(source, target, executor_moves)

    def move_on_driver(old: str) -> None:
        if old not in per_file_moves:
            source.move(old, target / path_mapping[old])
        elif source.exists(old):
            source.merge(old, target / path_mapping[old])

    run_in_parallel(move_on_driver, path_mapping.keys() - executor_moves.keys())


def _timestamp(age: timedelta = timedelta()) -> str:
    return f"{datetime.now(UTC) - age:%Y%m%dT%H%M%S%f}"
