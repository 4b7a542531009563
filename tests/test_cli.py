"""Tests for the CLI commands, run in the shared test SparkSession. The feed URL is fictitious."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberlake import cli
from emberlake.sources.day_folders import DayFolders
from emberlake.sources.day_table import DayTable
from tests.building import (
    MON,
    TUE,
    WED,
    make_arrow_table,
    ids_by_day,
    line,
    record,
    make_snapshot,
    write_data_folder,
)
from tests.feeds import ListEndpoint

RECORDS = (
    record("a", MON, battalion="B01", ems_units="2"),
    record("b", TUE, ems_units="3"),
    record("c", WED),
)
CALL = record("a", address="1 Main St", alarm_dttm="2024-01-01T10:00:00")


@pytest.fixture
def run(spark, monkeypatch, capsys):
    def run_command(*args, **options) -> str:
        cli.main(
            [
                *map(str, args),
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return run_command


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.jsonl"
    path.write_text("\n".join(map(json.dumps, RECORDS)))
    return path


@pytest.mark.parametrize(
    "words",
    ["load 2024-02-30", "load 2024-01-01 2024-01-02", "backfill 2024-01-02 2024-01-01"],
)
def test_rejects_invalid_date_arguments_before_spark_starts(monkeypatch, words):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main([*words.split(), "--feed=feed", "--table=table"])


def test_load_ingests_single_day_or_full_history(spark, run, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "HttpEndpoint", lambda url, order: ListEndpoint(RECORDS))
    options = {
        "feed": "https://feed.example/incidents.json",
        "table": tmp_path / "old",
        "layout": "folders",
    }
    assert run("load", TUE, **options).startswith("1 rows written")
    assert ids_by_day(DayFolders(spark, tmp_path / "old")) == {TUE: "b"}
    assert run("load", page_size=2, **options).startswith(
        f"3 rows written to 3 days from {MON} to {WED}"
    )
    run("compact", source=tmp_path / "old", target=tmp_path / "new")
    assert ids_by_day(DayTable(spark, tmp_path / "new")) == {
        MON: "a",
        TUE: "b",
        WED: "c",
    }


def test_export_to_reports_end_to_end(spark, run, export, tmp_path):
    table_path = tmp_path / "table"
    run("backfill", MON, TUE, feed=export, table=table_path, layout="area")
    run("sync", feed=export, table=table_path)
    run(
        "report",
        TUE,
        WED,
        "--by",
        "period",
        table=table_path,
        grain="week",
        out=tmp_path / "report",
    )
    (weekly_row,) = spark.read.parquet(str(tmp_path / "report")).collect()
    assert (weekly_row.week_start, weekly_row.n_rows, weekly_row.ems_units) == (
        MON,
        2,
        3,
    )
    assert "|5 " in run("sql", "SELECT sum(ems_units) FROM incidents", table=table_path)
    assert "B01" in run("extract", table=table_path)
    assert run(
        "summarize", MON, TUE, table=table_path, target=tmp_path / "summary"
    ).startswith("2 rows")
    run("star", table=table_path, target=tmp_path / "star")
    assert spark.read.parquet(str(tmp_path / "star" / "fact_incident")).count() == 3


def test_landed_files_are_appended_or_upserted(spark, run, export, tmp_path):
    options = {"target": tmp_path / "table", "quarantine": tmp_path / "quarantine"}
    assert "stored=3" in run("land", source=export, **options)
    (tmp_path / "later.jsonl").write_text(
        json.dumps(record("a", TUE)) + "\n" + json.dumps(record("a", WED))
    )
    run("upsert", source=tmp_path / "later.jsonl", **options)
    assert ids_by_day(DayTable(spark, tmp_path / "table")) == {TUE: "b", WED: "ac"}


@pytest.mark.parametrize(
    ("command", "name", "rows"),
    [
        ("follow-figures", "day_snapshots", make_snapshot(MON, 1, CALL)),
        ("follow-hours", "landed_records", [line(1, CALL)]),
        ("follow-episodes", "landed_records", [line(1, CALL)]),
    ],
)
def test_streams_process_available_files_and_stop(run, tmp_path, command, name, rows):
    (tmp_path / "landing").mkdir()
    pq.write_table(make_arrow_table(name, rows), tmp_path / "landing" / "first.parquet")
    run(
        command,
        source=tmp_path / "landing",
        target=tmp_path / "table",
        checkpoint=tmp_path / "checkpoint",
    )
    assert list((tmp_path / "table").rglob(f"incident_day={MON}/*.parquet"))


def test_snapshot_stream_accepts_json_lines(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    rows = make_snapshot(MON, 1, *RECORDS) + make_snapshot(TUE, 1)
    (tmp_path / "landing" / "first.jsonl").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    paths = {
        "source": tmp_path / "landing",
        "target": tmp_path / "table",
        "checkpoint": tmp_path / "checkpoint",
    }
    run("follow-snapshots", source_format="json", **paths)
    assert ids_by_day(DayTable(spark, tmp_path / "table")) == {MON: "abc"}


def test_landed_records_are_validated_and_upserted(spark, run, tmp_path):
    data_dir = write_data_folder(
        tmp_path, prior_incidents=RECORDS, landed_records=[line(1, record("a", TUE))]
    )
    options = {"source": f"{data_dir}/landed_*.parquet"}
    prior_path = f"{data_dir}/prior_incidents.parquet"
    run(
        "follow-verdicts",
        **options,
        prior=prior_path,
        target=tmp_path / "verdicts",
        checkpoint=tmp_path / "first",
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).collect() == [
        (1, "a", TUE, "moved")
    ]
    run(
        "follow-records",
        **options,
        quarantine=tmp_path / "bad",
        target=tmp_path / "table",
        checkpoint=tmp_path / "next",
    )
    assert ids_by_day(DayTable(spark, tmp_path / "table")) == {TUE: "a"}


def test_lists_audits_and_opens_store(run, export, tmp_path):
    store_path = tmp_path / "store"
    for _ in range(2):
        run("load", MON, feed=export, table=store_path, layout="folders")
    assert f"{MON}/_SUCCESS" in run("list", source=store_path)
    assert "B01" in run("inventory", source=store_path) and "B01" in run(
        "open", source=store_path
    )
    assert run("plan-backfill", source=store_path, feed=export).count("missing") == 2
    assert "store_writes/replaced/" in run("expired", table=store_path, keep_days=0)


def test_schema_evolution_reports_added_columns(run, tmp_path):
    (tmp_path / "lines.jsonl").write_text(json.dumps(record("a", shift="night")))
    paths = {
        "source": tmp_path / "lines.jsonl",
        "target": tmp_path / "table",
        "quarantine": tmp_path / "bad",
    }
    assert run("widen", **paths) == "added 'shift' as shift\n"


def test_recorded_runs_are_replayed(spark, run, awkward_dir, tmp_path):
    output = run("replay", data=awkward_dir, target=tmp_path)
    assert int(output.split()[0]) == DayTable(spark, tmp_path).read().count() > 0


def test_prints_named_query_results(run, awkward_dir):
    assert "2023-12-19" in run("query", "distinct_days", data=awkward_dir)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in cli.named_queries() if f"`{name}`" not in query_docs] == []


def test_report_raises_on_missing_table(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("report", MON, TUE, table=tmp_path / "mistyped")
