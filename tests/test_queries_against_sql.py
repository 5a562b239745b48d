"""Compare each query's result with its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from furrow.crosscheck import load_statement, statement_files
from furrow.registry import all_queries
from tests.support import assert_same_rows, run_duckdb

QUERIES = all_queries()
CASES = [
    (name, dataset)
    for name in QUERIES
    if name in statement_files()
    for dataset in ("sample", "awkward", "empty")
]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_query(name, tables):
        df = QUERIES[name](spark, data_dirs[tables])
        return df.columns, df.collect()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    columns, rows = results.pop((name, tables)).result()
    expected_columns, expected_rows = run_duckdb(
        data_dirs[tables], load_statement(name)
    )
    assert columns == expected_columns
    assert rows or tables == "empty"
    assert_same_rows(rows, expected_rows)
