"""Tests for URL filtering. All hosts and blocklist entries are fictitious."""

import random

import pytest
from pyspark.sql.functions import timestamp_seconds

from emberlake.llm.urls import filter_urls, build_validity_intervals
from tests.llm.corpora import documents, with_clashing_columns

# Time columns can have any orderable type. Integers keep the test cases short.
CAPTURE_SCHEMA = "page_id long, url string, fetched_at long"
ENTRY_SCHEMA = (
    "pattern string, action string, category string, listed_at long, expires_at long"
)


def verdict_by_brute_force(url, fetched_at, entries):
    host, *path = url.removeprefix("https://").split("/")
    for first_label in range(host.count(".") + 1):
        for depth in range(len(path), -1, -1):
            pattern = "/".join([host.split(".", first_label)[-1], *path[:depth]])
            matches = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[3] <= fetched_at
            ]
            _, action, category, listed_at, expires_at = max(
                matches, key=lambda entry: entry[3], default=[None] * 5
            )
            if action in ("block", "allow") and (
                expires_at is None or fetched_at < expires_at
            ):
                return action == "block", pattern, category, listed_at
    return False, None, None, None


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_skewed_hosts(spark):
    rng = random.Random(0)
    hosts = ["hot.example"] * 4 + [
        "a.hot.example",
        "b.a.hot.example",
        "not-hot.example",
        "example",
        "x.test",
    ]

    def generate_host_path(depths):
        return "/".join([rng.choice(hosts), *rng.choices("pq", k=rng.choice(depths))])

    actions = ["block", "block", "allow", "remove", "remove"]
    entries = [
        (
            generate_host_path([0, 0, 1, 2]),
            rng.choice(actions),
            f"c{listed_at}",
            listed_at,
            rng.choice([None, listed_at + rng.randrange(30)]),
        )
        for listed_at in rng.sample(range(200), 120)
    ]
    captures = [
        (page_id, f"https://{generate_host_path(range(4))}", rng.randrange(-5, 220))
        for page_id in range(3000)
    ]
    actual = filter_urls(
        documents(spark, captures, CAPTURE_SCHEMA),
        documents(spark, entries, ENTRY_SCHEMA),
    )
    assert sorted(actual.collect()) == [
        (*row, *verdict_by_brute_force(*row[1:], entries)) for row in captures
    ]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example", "block", "first", 1, None),
        ("http://a.example./", "allow", "second", 5, 7),
        ("a.example", "remove", "loses the tie", 9, None),
        ("a.example", "block", "ends sooner", 9, 10),
        *[("a.example", "block", "third", 9, None)] * 2,
        ("a.example", "remove", None, 12, None),
        ("a.example/Path/", "block", None, 3, None),
        ("b.example", "block", "expired at once", 3, 3),
        *[
            (None, "block", "x", 1, None),
            ("", "block", "x", 1, None),
            ("c.example", "block", "x", None, None),
        ],
        *[("c.example", None, "x", 1, None), ("c.example", "ban", "x", 1, None)],
    ]
    assert sorted(
        build_validity_intervals(documents(spark, entries, ENTRY_SCHEMA)).collect(),
        key=lambda row: row.valid_from,
    ) == [
        (2, 0, "a.example", "block", "first", 1, 5),
        (2, 1, "a.example/Path", "block", None, 3, None),
        (2, 0, "a.example", "allow", "second", 5, 7),
        (2, 0, "a.example", "block", "third", 9, 12),
    ]


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    blocked_urls = [
        "HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z",
        " bad.example",
        "//bad.example?q",
        "http://10.0.0.1/",
    ]
    blocked_urls += [
        "http://[::1]:80/",
        "http://bad.example\\@good.example",
        "http://good.example//ads/1",
    ]
    blocked_urls += [
        "http://" + "a." * 20_000 + "bad.example" + "/a" * 20_000,
        "bad.example",
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://",
        "http://notbad.example",
        "http://bad.example.org",
        "http://1.10.0.0.1",
    ]
    allowed_urls += [
        "http://bad.example@good.example",
        "http://good.example/adsense?u=http://bad.example",
    ]
    rows = [(None, url, 5) for url in (blocked_urls + allowed_urls) * 2] + [
        (1, "bad.example", None),
        (1, "bad.example", 0),
    ]
    patterns = ["bad.example", "good.example/ads", "10.0.0.1", "[::1]"]
    entries = documents(
        spark, [(pattern, "block", None, 1, None) for pattern in patterns], ENTRY_SCHEMA
    ).drop("expires_at")
    captures = with_clashing_columns(
        documents(spark, rows, CAPTURE_SCHEMA), "capture", "entry", "blocked", "host"
    )
    captures = captures.withColumn("fetched_at", timestamp_seconds("fetched_at"))
    actual = filter_urls(
        captures, entries.withColumn("listed_at", timestamp_seconds("listed_at"))
    ).collect()
    assert len(actual) == len(rows) and {row.entry for row in actual} == {"extra"}
    assert sorted(row.url for row in actual if row.blocked) == sorted(blocked_urls * 2)


def test_empty_blocklist_blocks_nothing_and_empty_captures_return_no_rows(spark):
    captures = documents(spark, [(1, "a.example", 1)], CAPTURE_SCHEMA)
    entries = documents(spark, [("a.example", "block", None, 0, None)], ENTRY_SCHEMA)
    assert filter_urls(captures, entries.limit(0)).collect() == [
        (1, "a.example", 1, False, None, None, None)
    ]
    assert filter_urls(captures.limit(0), entries).collect() == []
