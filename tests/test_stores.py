"""Test listing and reading data stores written by external tools."""

import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from emberlake.audits.store import find_days_to_reload, inventory
from emberlake.files import Folder
from emberlake.sources import objects
from emberlake.sources.day_folders import DayFolders
from emberlake.sources.objects import list_objects, move_files
from emberlake.sources.open_store import read_store
from tests.building import MON, TUE, WED, record, make_typed_df
from tests.comparing import assert_same_rows

# Falls in the daylight saving time gap in America/New_York.
TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def write_files(root, files: dict[str, bytes | dict]) -> str:
    for rel_path, content in files.items():
        (root / rel_path).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, dict):
            pq.write_table(pa.table(content), root / rel_path)
        else:
            (root / rel_path).write_bytes(content)
        os.utime(root / rel_path, (0, TIMESTAMP.replace(tzinfo=UTC).timestamp()))
    return str(root)


def test_list_objects_returns_all_files_with_exact_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "_FOLDERS_PER_TASK", 2)
    paths = [
        "_SUCCESS",
        ".hidden/x.crc",
        "a/_temporary/0/part",
        "a/k=%2F +ñ:/[1]*?.parquet",
        "A/ b\n",
        "b/" * 9 + "c",
    ]
    files = {path: b"x" * size for size, path in enumerate(paths)}
    root = write_files(tmp_path / "my store%20", files)
    (tmp_path / "my store%20" / "empty").mkdir()
    assert_same_rows(
        list_objects(spark, f"{root}/").collect(),
        [(path, len(files[path]), TIMESTAMP) for path in paths],
    )
    assert (
        list_objects(spark, f"{root}/empty").collect()
        == list_objects(spark, f"{root}/missing").collect()
        == []
    )


def test_on_disk_store_can_be_audited_from_file_listing(spark, tmp_path):
    store = DayFolders(spark, tmp_path / "incidents")
    store.replace_days(
        make_typed_df(spark, record("a", MON, neighborhood_district="A/B")),
        covering=[TUE],
    )
    listing_df = list_objects(spark, str(tmp_path))
    source_df = make_typed_df(spark, record("b", TUE), record("c", WED))
    assert [row[:4] for row in inventory(listing_df).collect()] == [
        (f"{MON}T00:00:00.000", "A/B", None, 1)
    ]
    reload_reasons = {
        row.incident_day: row.reason
        for row in find_days_to_reload(listing_df, source_df).collect()
    }
    assert reload_reasons == {MON: "withdrawn", TUE: "empty", WED: "missing"}


def test_move_files_merges_directories_and_is_idempotent(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(
            ["from/a/1", "from/a/deep/2", "from/b/3", "from/b/4", "to/c/5"], b"x"
        ),
    )
    for _ in range(2):
        move_files(
            Folder(spark, tmp_path / "from"),
            Folder(spark, tmp_path / "to"),
            {"a": "c", "b/3": "b/3"},
        )
    actual_paths = {
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert actual_paths == {"to/c/1", "to/c/deep/2", "to/b/3", "from/b/4", "to/c/5"}


def test_read_store_preserves_data_and_partition_columns_across_mixed_layouts(
    spark, tmp_path
):
    files = {
        "old/shift=night/ward=01/part.parquet": {
            "id": ["a", "a"],
            "extra": ["", None],
            "ward": [7, 7],
        },
        "ward=A%2FB%3D%25+ ñ/bare/shift=__HIVE_DEFAULT_PARTITION__/k=v.parquet": {
            "id": ["b"],
            "a.b": [1],
        },
        "loose.parquet": {"ward": [9], "id": ["c"]},
        "_temporary/part.parquet": {"id": ["unfinished"]},
        "other=1/notes.txt": b"not a data file",
    }
    store_df = read_store(spark, write_files(tmp_path / "zone=[x], y" / "store", files))
    assert sorted(store_df.columns) == ["a.b", "extra", "id", "shift", "ward"]
    assert_same_rows(
        store_df.select("id", "extra", "`a.b`", "shift", "ward").collect(),
        [
            ("a", "", None, "night", "01"),
            ("a", None, None, "night", "01"),
            ("b", None, 1, None, "A/B=%+ ñ"),
            ("c", None, None, None, "9"),
        ],
    )


def test_partition_filter_prunes_non_matching_files(spark, tmp_path):
    files = {
        "a/shift=day/part.parquet": {"id": ["a"]},
        "shift=night/part.parquet": {"id": ["b"]},
    }
    store_df = read_store(spark, write_files(tmp_path, files))
    (tmp_path / "a/shift=day/part.parquet").write_text("damaged on purpose")
    assert store_df.filter("shift = 'night'").collect() == [("b", "night")]


def test_read_store_returns_no_rows_without_data_files(spark, tmp_path):
    assert (
        read_store(spark, write_files(tmp_path, {"k=v/_SUCCESS": b""})).collect() == []
    )
