"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from emberlake.plain_sql import load_query_sql
from emberlake.plans.queries import approx_distinct_rollup
from emberlake.reports.queries import approx_response_quantiles
from tests.comparing import connect

EXACT_DISTINCT_COUNTS_SQL = load_query_sql("emberlake.plans", "exact_distinct_counts")
SORTED_RESPONSES_SQL = load_query_sql("emberlake.reports", "sorted_responses")


@pytest.fixture(params=["larger_sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    with connect(data_dir) as connection:
        exact_counts = {
            row[:3]: row[3:]
            for row in connection.sql(EXACT_DISTINCT_COUNTS_SQL).fetchall()
        }
    estimates = approx_distinct_rollup(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        n_rows, *distinct_counts = exact_counts[row[:3]]
        assert row.n_rows == n_rows
        assert [row.approx_incidents, row.approx_addresses] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    with connect(data_dir) as connection:
        response_times = dict(connection.sql(SORTED_RESPONSES_SQL).fetchall())
    estimates = approx_response_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(response_times)
    for district, n_rows, *quantiles in estimates:
        times = response_times[district]
        tolerance = 0.005 * n_rows + 1
        assert n_rows == len(times)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in times
            assert (
                bisect_left(times, value) + 1 - tolerance
                <= q * n_rows
                <= bisect_right(times, value) + tolerance
            )
