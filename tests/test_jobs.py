"""Tests for batch job reruns, interruptions and validation. Malformed records are synthetic."""

import json
import uuid
from datetime import datetime, timedelta

import pytest

from emberlake.audits.validation import VALIDATION_RULES, write_flagged
from emberlake.plans import replay, star, summaries, warehouse
from emberlake.plans.compaction import compact, build_layout_report
from emberlake.schema import AREA_KEYS, DAY
from emberlake.sources.day_folders import DayFolders
from emberlake.sources.day_table import DayTable
from emberlake.sources.inputs import read_typed
from tests.building import (
    MON,
    THU,
    TUE,
    WED,
    list_data_files,
    make_df,
    ids_by_day,
    point,
    make_raw_df,
    record,
    make_snapshot,
    make_typed_df,
)
from tests.comparing import assert_same_rows


def test_replay_applies_only_complete_runs_and_is_idempotent(spark, tmp_path):
    recorded_runs = [
        (None, [[record("a", MON), record("b", TUE)], [record("c", WED)], []]),
        (str(TUE), [[]]),
        (str(MON), [[record("d", THU)], []]),
        (str(WED), [[record("e", WED)]]),
        ("2024-02-30", [[record("f", WED)], []]),
    ]
    runs, responses = [], []
    for run_id, (day_arg, pages) in enumerate(recorded_runs):
        started_at = datetime(2024, 2, 1) + timedelta(hours=run_id)
        runs.append(
            {
                "run_id": run_id,
                "day_arg": day_arg,
                "page_limit": 2,
                "started_at": started_at,
            }
        )
        for page_index, page in enumerate(pages):
            metadata = {
                "response_id": len(responses),
                "run_id": run_id,
                "fetched_at": started_at,
                "http_status": 200,
            }
            responses.append(
                {**metadata, "page_offset": 2 * page_index, "body": json.dumps(page)}
            )
    table = DayTable(spark, tmp_path, replay.REPLAYED_SCHEMA)
    for _ in range(2):
        replay.replay_runs(
            make_df(spark, "load_runs", runs),
            make_df(spark, "feed_pages", responses),
            table,
        )
        assert ids_by_day(table) == {MON: "d", WED: "c"}


def test_compacting_empty_table_produces_empty_report(spark, tmp_path):
    table = DayTable(spark, tmp_path / "new")
    assert compact(DayFolders(spark, tmp_path / "old"), table).rows == 0
    assert build_layout_report(table).collect() == []


def test_star_schema_round_trips_records_with_stable_surrogate_keys(
    spark, awkward_dir, tmp_path
):
    incidents_df = read_typed(spark, awkward_dir)
    root = str(tmp_path)
    star.build_star_schema(incidents_df, root)
    columns = ["id", "suppression_personnel", DAY, *AREA_KEYS]
    facts = star.read_star_schema(spark, root).collect()
    assert_same_rows(
        [[fact[name] for name in (*columns, "supervisor_district")] for fact in facts],
        incidents_df.selectExpr(*columns, "nullif(supervisor_district, '')").collect(),
    )
    for key, *attributes in star.DIMENSIONS.values():
        pairs = {
            (fact[key], tuple(fact[name] for name in attributes)) for fact in facts
        }
        keys, members = map(set, zip(*pairs))
        assert None not in keys and len(keys) == len(members) == len(pairs)
    for fact in facts:
        day = fact[DAY]
        assert fact.week_start == (day and day - timedelta(days=day.weekday()))
        assert fact.quarter_start == (
            day and day.replace(month=day.month - (day.month - 1) % 3, day=1)
        )

    star.build_star_schema(incidents_df.filter("battalion = 'B02'"), root)
    assert_same_rows(
        star.read_star_schema(spark, root).collect(),
        [fact for fact in facts if fact.battalion == "B02"],
    )


def test_summary_refresh_recomputes_only_reloaded_partitions(spark, tmp_path):
    summary = DayTable(spark, tmp_path, summaries.SUMMARY_SCHEMA)
    records = [
        record("a", MON, battalion="B01"),
        record("b", MON),
        record("c", TUE),
        record("d", WED),
    ]
    summaries.write_summary(make_typed_df(spark, *records), summary)
    files_before = list_data_files(tmp_path)
    snapshots = (
        make_snapshot(MON, 2, record("b"), record("e", None))
        + make_snapshot(MON, 1, *records)
        + make_snapshot(TUE, 1)
    )
    for _ in range(2):
        summaries.refresh_summary(make_df(spark, "day_snapshots", snapshots), summary)
        assert sorted(summary.read().select(DAY, "battalion", "n_rows").collect()) == [
            (MON, None, 2),
            (WED, None, 1),
        ]
    assert [
        path.split("/")[0] for path in files_before & list_data_files(tmp_path)
    ] == [f"{DAY}={WED}"]


@pytest.mark.parametrize("sub_keys", [(), AREA_KEYS])
def test_published_table_reflects_later_loads_and_prunes_partitions(
    spark, tmp_path, sub_keys
):
    table = DayTable(spark, tmp_path / "it's here", sub_keys=sub_keys)
    table_name = f"incidents_{uuid.uuid4().hex}"
    table.replace_days(
        make_typed_df(
            spark, record("a", MON), record("b", TUE, battalion="B02"), record("c", WED)
        )
    )
    warehouse.publish_table(table, table_name)
    assert spark.table(table_name).count() == 3
    new_records = [
        record("d", day, battalion="01", neighborhood_district="A/B=C")
        for day in (TUE, THU)
    ]
    # A write refreshes only its own day partitions, so it does not discover one written by another application.
    DayTable(spark, table.folder.uri).replace_day(
        make_typed_df(spark, record("unseen")), "2023-01-01"
    )
    table.replace_days(
        make_typed_df(spark, *new_records, record("e", THU), record("f", None)),
        covering=[WED],
    )
    assert sorted(row.id for row in spark.table(table_name).collect()) == list("addef")
    totals_df = warehouse.query_weekly_battalion_totals(spark, table_name, TUE, THU)
    assert_same_rows(
        totals_df.select("week_start", "battalion", "n_rows").collect(),
        [(MON, "01", 2), (MON, None, 1)],
    )
    with pytest.raises(ValueError, match="taken"):
        warehouse.publish_table(DayTable(spark, tmp_path / "other"), table_name)


def test_validation_counts_failed_rows_per_rule(spark, tmp_path):
    valid = record(
        "a",
        alarm_dttm="2024-01-01T10:00:00",
        battalion="B01",
        neighborhood_district="Harbor",
    )
    invalid = [
        {**valid, "id": "b", "point": point(0, 0)},
        {**valid, "id": "b", "close_dttm": "2024-01-01T09:59:59"},
    ]
    counts = write_flagged(
        make_raw_df(spark, valid, *invalid), str(tmp_path / "flagged")
    )
    assert counts == {
        **dict.fromkeys(VALIDATION_RULES, 0),
        "repeated_id": 2,
        "time_order": 1,
        "bad_point": 1,
    }
    violations = {
        row.problems for row in spark.read.parquet(str(tmp_path / "flagged")).collect()
    }
    assert violations == {"repeated_id,bad_point", "repeated_id,time_order"}
