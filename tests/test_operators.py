"""Test operators with non-trivial distributed implementations against brute-force results."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from emberlake.operators.components import connected_components
from emberlake.operators.dedup import get_most_complete_per_id
from emberlake.operators.diff import diff_days, diff_records
from emberlake.operators.paging import number_rows, page
from emberlake.operators.records import filter_days
from emberlake.operators.running import with_prefix_sums
from emberlake.operators.sampling import stratified_sample
from emberlake.operators.stacking import append
from emberlake.reports.dimensions import summarize
from emberlake.reports.links import find_linked_groups
from emberlake.schema import DAY
from emberlake.scratch import Scratch, materialize
from emberlake.session import overriding
from tests.building import (
    MON,
    THU,
    TUE,
    WED,
    make_df_from_columns,
    point,
    make_raw_df,
    record,
    make_typed_df,
)
from tests.comparing import assert_same_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def find_reference_components(edges: list[tuple[int, int]]) -> set[frozenset]:
    components = set()
    for edge in (frozenset(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


def test_connected_components_match_reference_on_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 200)),
        (5000, 5000),
        (2**62, -(2**62)),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(100)] * 2
    src_nodes, dst_nodes = map(list, zip(*edges))
    nodes_by_component = {}
    for node, component in connected_components(
        make_df_from_columns(spark, a=src_nodes, b=dst_nodes)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_reference_components(edges))
    )


def test_linked_groups_handle_skewed_call_number_without_pair_explosion(spark):
    incidents_df = spark.range(90_000).selectExpr(
        "int(id) incident_number", "string(if(id % 3 = 0, 0, id)) call_number"
    )
    group_size_counts = (
        find_linked_groups(incidents_df).groupBy("group_size").count().collect()
    )
    assert dict(group_size_counts) == {30_000: 30_000, 1: 60_000}


def test_pagination_has_no_overlaps_or_gaps(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "", "ﬀ", "😀", None]),
            rng.choice([*"abcdefgh", None]),
        )
        for _ in range(70)
    ]
    lead_values, rest_values = map(list, zip(*rows))
    df = make_df_from_columns(spark, lead=lead_values, rest=rest_values)
    pages = [
        sorted(page(df, df.columns, offset, 30).collect()) for offset in (0, 30, 60, 90)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    assert [len(page_rows) for page_rows in pages] == [30, 30, 10, 0]
    assert sum(pages, []) == [
        (position, *row) for position, row in enumerate(sorted_rows)
    ]


def test_pagination_resolves_large_offsets_by_unique_key_ranges(spark):
    df = spark.range(100_000).selectExpr("id * 7919 % 100000 AS key")
    with overriding(spark, NO_COALESCE_SETTINGS):
        assert sorted(page(df, ["key"], 99_995, 10).collect()) == [
            (key, key) for key in range(99_995, 100_000)
        ]
        assert page(df, ["key"], 2**40, 10).collect() == []


def test_number_rows_distributes_identical_rows_across_tasks(spark):
    with overriding(spark, NO_COALESCE_SETTINGS):
        numbered_df = number_rows(
            spark.range(8000, numPartitions=8).selectExpr("'hot' AS key"), ["key"]
        )
    assert sorted(row.row_position for row in numbered_df.collect()) == list(
        range(8000)
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in numbered_df.inputFiles())
        <= 3000
    )


def test_prefix_sums_carry_across_partitions_of_skewed_group(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 10 = 0, 'small', NULL) AS name")
    with overriding(spark, NO_COALESCE_SETTINGS), Scratch(spark, "sums") as scratch:
        actual_rows = with_prefix_sums(
            df, scratch, ["id"], ["name"], before=col("id")
        ).collect()
        running_totals = Counter()
    assert len(actual_rows) == 3000
    for row_id, name, prefix_sum in sorted(actual_rows):
        assert prefix_sum == running_totals[name]
        running_totals[name] += row_id


def test_pagination_rejects_negative_offset(spark):
    with pytest.raises(ValueError):
        page(spark.range(3), ["id"], -1, 2)


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, tmp_path
):
    rows = (
        [("big", str(i % 40)) for i in range(90)]
        + [("same", "x")] * 30
        + [(None, None), (None, "y")]
    )
    strata, values = map(list, zip(*rows))
    pq.write_table(
        make_df_from_columns(spark, stratum=strata, value=values).toArrow(),
        tmp_path / "rows",
        row_group_size=10,
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    sampled_rows = stratified_sample(df, ["stratum"], 20).collect()
    for stratum, size in Counter(strata).items():
        stratum_sample = [row for row in sampled_rows if row.stratum == stratum]
        assert sorted(row.draw_number for row in stratum_sample) == list(
            range(1, min(size, 20) + 1)
        )
        assert {(row.stratum_rows, row.sample_weight) for row in stratum_sample} == {
            (size, size / len(stratum_sample))
        }
    assert Counter((row.stratum, row.value) for row in sampled_rows) <= Counter(rows)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_same_rows(stratified_sample(df, ["stratum"], 20).collect(), sampled_rows)


def test_stratified_sample_gives_duplicate_rows_equal_probability(spark):
    df = spark.range(20_000).selectExpr(
        "id DIV 10 AS stratum", "greatest(id % 10, 3) AS value"
    )
    sample_counts = dict(
        stratified_sample(materialize(df), ["stratum"], 3)
        .groupBy("value")
        .count()
        .collect()
    )
    assert sample_counts == pytest.approx(
        {3: 2400, **dict.fromkeys(range(4, 10), 600)}, abs=100
    )


def test_append_preserves_duplicates_by_position_or_by_name(spark):
    first_df = make_df_from_columns(spark, a=["1", "1"], b=["2", "2"])
    second_df = make_df_from_columns(spark, c=["3"], a=["4"])
    assert_same_rows(
        append([first_df, first_df.limit(0), second_df]).collect(),
        [("1", "2"), ("1", "2"), ("3", "4")],
    )
    assert_same_rows(
        append([first_df, second_df], by_name=True).collect(),
        [("1", "2", None)] * 2 + [("4", None, "3")],
    )
    with pytest.raises(ValueError):
        append([])


def test_filter_days_matches_null_day_only_when_requested(spark):
    records_df = make_typed_df(
        spark, record("a", MON), record("b", TUE), record("c", None)
    )
    for days, expected_ids in (
        ([str(MON)], ["a"]),
        ([TUE, None], ["b", "c"]),
        ([], []),
    ):
        assert [
            row.id for row in filter_days(records_df, days).collect()
        ] == expected_ids


def test_deduplication_is_independent_of_input_order(spark):
    duplicates = [
        record("a", city="Port"),
        record("a", city="Bay", point=point(1, 2)),
        record("a", city="", box=""),
    ]
    for rows in (duplicates, duplicates[::-1]):
        (result,) = get_most_complete_per_id(
            make_raw_df(spark, *rows).coalesce(1)
        ).collect()
        assert (
            result.city,
            result.point.coordinates,
            result.n_filled,
            result.n_copies,
        ) == ("Bay", ["1", "2"], 3, 3)


def test_deduplication_preserves_identical_rows_without_id(spark):
    rows = [record(None, city="Port")] * 3 + [
        record("", city="Port"),
        record(None, city="Bay"),
        *[record("a")] * 2,
    ]
    deduped_rows = (
        get_most_complete_per_id(make_raw_df(spark, *rows).coalesce(1))
        .select("id", "city", "n_copies")
        .collect()
    )
    assert_same_rows(
        deduped_rows,
        [(None, "Port", 1)] * 3 + [("", "Port", 1), (None, "Bay", 1), ("a", None, 2)],
    )


def test_diff_days_detects_duplicate_and_point_changes_but_ignores_formatting(spark):
    source = [record(record_id, MON) for record_id in "aab"] + [
        record("c", TUE, ems_units="007", battalion="")
    ]
    stored = [record(record_id, MON) for record_id in "abb"] + [
        record("c", TUE, ems_units="7")
    ]
    source += [record("d", WED, point=point(None)), *[record("e", THU)] * 2]
    stored += [record("d", WED, point=point()), *[record("f", THU)] * 2]
    status_df = diff_days(
        make_typed_df(spark, *source), make_typed_df(spark, *stored)
    ).select(DAY, "day_status")
    assert dict(status_df.collect()) == {
        MON: "changed",
        TUE: "same",
        WED: "changed",
        THU: "changed",
    }


def test_diff_records_reports_swapped_values_as_update_without_changed_fields(spark):
    prior = [
        record("a", city="x", box="1"),
        record("a", city="y", box="2"),
        record("b"),
        record("c"),
    ]
    source = [
        record("a", city="x", box="2"),
        record("a", city="y", box="1"),
        *[record("b")] * 2,
        record("c", city=""),
    ]
    changes_df = diff_records(make_raw_df(spark, *prior), make_raw_df(spark, *source))
    assert sorted(changes_df.collect()) == [
        ("a", "update", 2, 2, ""),
        ("c", "update", 1, 1, "city"),
    ]


def test_summarize_without_grouping_columns_returns_grand_total(spark):
    incident_numbers = ["63", "64", "064", "-1", "-64", "-65", "NA"]
    records_df = make_typed_df(
        spark,
        *(
            record("a", incident_number=number, ems_units="2147483647")
            for number in incident_numbers
        ),
    )
    (total,) = summarize(records_df, by=[]).collect()
    assert (total.n_rows, total.n_incidents, total.ems_units, total.other_units) == (
        7,
        5,
        7 * (2**31 - 1),
        None,
    )
    assert summarize(records_df.filter(lit(False)), by=[]).first()[:3] == (0, 0, None)
    with pytest.raises(ValueError, match="unknown kind"):
        summarize(records_df, with_totals="pyramid")
