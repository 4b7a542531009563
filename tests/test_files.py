"""Tests for landed files, exports and scratch space. Malformed lines are synthetic."""

import csv
import json
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberlake.scratch import Scratch, get_checkpoint_root
from emberlake.session import full_width, with_default_settings
from emberlake.sources.exports import write_export
from emberlake.sources.parquet import read_merged
from tests.building import point, make_raw_df, record
from tests.comparing import assert_same_rows


def test_read_merged_merges_schemas_by_column_name(spark, tmp_path):
    (tmp_path / "new").mkdir()
    pq.write_table(
        pa.table({"id": ["a", "a"], "old": ["", None]}), tmp_path / "old.parquet"
    )
    pq.write_table(
        pa.table({"new": ["x"], "id": ["b"]}), tmp_path / "new" / "part.parquet"
    )
    (tmp_path / "notes.txt").write_text("not a data file")
    rows = read_merged(spark, str(tmp_path)).select("id", "old", "new").collect()
    assert_same_rows(rows, [("a", "", None), ("a", None, None), ("b", None, "x")])


def test_csv_export_preserves_whitespace_quotes_and_points(spark, tmp_path):
    address = ' 1, "Main" \\ St\n '
    write_export(
        make_raw_df(spark, record("a", address=address, point=point(1, 2))),
        str(tmp_path / "export"),
        "csv",
    )
    (part_file,) = (tmp_path / "export").glob("*.csv")
    with part_file.open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert (row["address"], json.loads(row["point"])) == (address, point(1, 2))


def test_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_export(spark.range(1), str(tmp_path))


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_directory(spark):
    sibling = Scratch(spark, "neighbour")
    with Scratch(spark, "work") as scratch:
        assert Path(scratch.uri).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert scratch.keep(spark.range(5)).count() == 5
    assert sibling.exists() and not scratch.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("master", "cores", "tasks"),
    [("local[4]", 4, 4), ("yarn", 2, 200), ("yarn", 4000, 4000)],
)
def test_parallelism_is_not_underestimated_during_cluster_startup(master, cores, tasks):
    assert (
        full_width(
            SimpleNamespace(
                sparkContext=SimpleNamespace(master=master, defaultParallelism=cores)
            )
        )
        == tasks
    )


def test_default_settings_respect_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with with_default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None
