"""Distributed file listing and moves. These run on executors because the file count grows with the data.

Tasks access storage through Arrow file systems, which read credentials from the executor environment.
"""

import re
from collections import deque
from collections.abc import Collection, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from emberlake.files import Folder
from emberlake.operators.stacking import append
from emberlake.scratch import Scratch
from emberlake.session import full_width, register_pickle_by_value

register_pickle_by_value(__name__)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRY_COLUMNS = "object_name string, size_bytes long, modified_at timestamp_ntz"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_FOLDERS_PER_TASK = 1000
_ENTRIES_PER_BATCH = 10_000


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` with their ``object_name`` (relative path), ``size_bytes`` and ``modified_at`` (UTC).

    Unlike Spark's own listing, this includes empty files and names starting with ``_`` or ``.``, and is never collected
    to the driver. Names are not decoded. Returns no rows if the root is missing or contains no files.
    """
    return _list_files_recursive(Folder(spark, root), [""], Scratch(spark, "listing"))


def move_files(source: Folder, target: Folder, path_mapping: Mapping[str, str]) -> None:
    """Move each file or directory ``source / old`` to ``target / new`` file by file, merging into existing directories.

    Files that have already been moved are skipped, so this is safe to rerun after an interruption.
    """
    first_names = {
        old.partition("/")[0]: new.partition("/")[0]
        for old, new in path_mapping.items()
    }
    move_partition = partial(
        _move_batches, source.qualified(), target.qualified(), first_names
    )
    with Scratch(source.spark, "moves") as scratch:
        files_df = _list_files_recursive(source, path_mapping, scratch).repartition(
            full_width(source.spark), "object_name"
        )
        files_df.mapInArrow(move_partition, _ENTRY_COLUMNS).write.format("noop").mode(
            "append"
        ).save()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, unescaped Hadoop path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    filesystem, base = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, (base.rstrip("/") + path).rstrip("/")


def _list_files_recursive(
    root: Folder, paths: Collection[str], scratch: Scratch
) -> DataFrame:
    """List the files at or under ``paths`` in passes. Directories over a task's limit are redistributed in the next pass."""
    spark, listings = root.spark, []
    pending_df = spark.createDataFrame(pa.table({"object_name": list(paths)}))
    while not listings or not pending_df.isEmpty():
        listings.append(
            scratch.keep(
                pending_df.mapInArrow(partial(_walk, root.qualified()), _ENTRY_COLUMNS)
            )
        )
        pending_df = (
            listings[-1]
            .filter("size_bytes IS NULL")
            .repartition(full_width(spark), "object_name")
        )
    return append(listings).filter("size_bytes IS NOT NULL")


def _walk(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the files at or under the given paths, plus a row with a null size for each directory not yet listed."""
    filesystem, root = resolve_arrow_path(uri)

    def to_entry(info) -> dict:
        file_metadata = (
            {"size_bytes": info.size, "modified_at": info.mtime_ns // 1000}
            if info.is_file
            else {}
        )
        return {"object_name": info.path[len(root) + 1 :], **file_metadata}

    for batch in batches:
        names = batch["object_name"].to_pylist()
        queue = deque(
            filesystem.get_file_info([f"{root}/{name}".rstrip("/") for name in names])
        )
        entries = []
        # When listing the root, defer all of its subdirectories to other tasks.
        remaining_listings = len(names) + _FOLDERS_PER_TASK * any(names)
        while queue:
            info = queue.popleft()
            if info.type == FileType.Directory and remaining_listings:
                queue += filesystem.get_file_info(
                    FileSelector(info.path, allow_not_found=True)
                )
                remaining_listings -= 1
            elif info.type in (FileType.File, FileType.Directory):
                entries.append(to_entry(info))
            if len(entries) == _ENTRIES_PER_BATCH or not queue:
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)
                entries = []


def _move_batches(
    source_uri: str,
    target_uri: str,
    first_names: Mapping[str, str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (filesystem, source), (_, target) = resolve_arrow_path(
        source_uri
    ), resolve_arrow_path(target_uri)
    for batch in batches:
        for name in batch["object_name"].to_pylist():
            first_segment, separator, subpath = name.partition("/")
            destination = f"{target}/{first_names[first_segment]}{separator}{subpath}"
            filesystem.create_dir(destination.rpartition("/")[0])
            try:
                filesystem.move(f"{source}/{name}", destination)
            except OSError:
                # An earlier attempt of this task may have already moved the file.
                source_info, destination_info = filesystem.get_file_info(
                    [f"{source}/{name}", destination]
                )
                if source_info.is_file or not destination_info.is_file:
                    raise
        yield batch
