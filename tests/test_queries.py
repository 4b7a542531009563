"""Test each named query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from emberlake.cli import named_queries
from emberlake.plain_sql import load_query_sql
from tests.comparing import assert_matches_sql

QUERIES = named_queries()
PACKAGES = {
    name: query.__module__.rpartition(".")[0] for name, query in QUERIES.items()
}
WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if files(package).joinpath("sql", f"{name}.sql").is_file()
]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""

    def assert_query_matches_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir),
            load_query_sql(PACKAGES[name], name),
            data_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(6)
    yield {
        (name, folder): executor.submit(
            assert_query_matches_sql, name, request.getfixturevalue(f"{folder}_dir")
        )
        for name, folder in ((case["name"], case["folder"]) for case in cases)
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
