"""Tests that results are unaffected by partitioning, row order and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, lit

from furrow.operators.ranking import with_row_number
from furrow.registry import all_queries
from furrow.session import run_concurrently
from furrow.sources.tables import SCHEMAS, read_table
from furrow.sources.upsert import KeyedTable
from tests.support import assert_same_rows

ORDER_SENSITIVE = [
    "silver_trade_flows",
    "silver_production",
    "gold_market_summary",
    "gold_brand_share",
    "gold_top_exporters",
    "latest_top_exporters",
    "driver_correlations",
    "observed_month_profile",
    "production_sorted_listing",
    "forecast_scenarios",
    "forecast_comparison",
]


@pytest.fixture(scope="module")
def scattered(spark, data_dirs, tmp_path_factory):
    """Repartition each edge-case table into nine files, changing the row order."""
    output_dir = tmp_path_factory.mktemp("scattered")

    def write_repartitioned(name):
        df = read_table(spark, data_dirs["awkward"], name)
        df.repartition(9).write.parquet(str(output_dir / f"{name}.parquet"))

    run_concurrently(spark, write_repartitioned, SCHEMAS)
    return str(output_dir)


@pytest.fixture
def flaky(spark):
    """Return a DataFrame of IDs 0-99 whose tasks each fail once after emitting their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This task fails on purpose.")

    return spark.range(0, 100, 1, 2).mapInArrow(fail_once, "id bigint")


@pytest.mark.parametrize("name", ORDER_SENSITIVE)
def test_results_are_independent_of_file_layout_and_row_order(
    spark, data_dirs, scattered, name
):
    query = all_queries()[name]
    input_dirs = [scattered, data_dirs["awkward"]]
    results = run_concurrently(
        spark, lambda path: query(spark, path).collect(), input_dirs
    )
    assert_same_rows(*results.values())


def test_task_retries_do_not_duplicate_rows_or_inflate_row_count(warehouse, flaky):
    assert warehouse.replace("gold", "numbers", flaky) == 100
    assert warehouse.read("gold", "numbers").count() == 100


def test_rows_are_numbered_without_gaps_after_retries(flaky):
    numbered = with_row_number(flaky, [desc("id")])
    assert_same_rows(
        numbered.collect(), [(100 - number, number) for number in range(100)]
    )


def test_upsert_tolerates_task_retries(warehouse, flaky):
    schema = "id bigint, half boolean, version int"
    table = KeyedTable(
        warehouse, "gold", "t", schema, ["id", "half"], "version", "half"
    )
    for version in (1, 2):
        table.upsert(
            flaky.withColumns({"half": col("id") < 50, "version": lit(version)})
        )
    assert_same_rows(
        table.read().collect(), [(number, number < 50, 2) for number in range(100)]
    )
