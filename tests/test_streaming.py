"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from furrow import cli
from furrow.crosscheck import with_dependencies
from furrow.sources.upsert import KeyedTable
from furrow.streaming import responses, totals
from furrow.streaming.landing import (
    ROCKSDB_STATE_SETTINGS,
    await_all,
    read_landing_stream,
)
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    run_duckdb,
    run_sql_statement,
)

TRADE_TOTALS = """
-- uses: named_trade_lines
SELECT year, reporter_m49, flow_code, count(*), sum(fob_value_usd), sum(quantity_units)
FROM named_trade_lines GROUP BY ALL
"""
SEGMENT_TOTALS = """
-- uses: clean_monthly_sales
SELECT market_id, year, hp_category, count(*), sum(units_sold),
       max(month) FILTER (month BETWEEN 1 AND 12)
FROM clean_monthly_sales GROUP BY ALL
"""


@pytest.fixture
def deliver(spark, data_dirs, warehouse, tmp_path):
    """Return a helper that lands selected thirds of a table, one file each, and streams them."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_and_process(table, start_queries, chunk_indices):
        source_table = pq.read_table(Path(data_dirs["awkward"]) / f"{table}.parquet")
        for index in chunk_indices:
            pq.write_table(source_table[index::3], landing_dir / f"{index}.parquet")
        queries = start_queries(
            read_landing_stream(spark, str(landing_dir), table, files_per_batch=1),
            warehouse,
        )
        await_all(queries)
        return queries

    return land_and_process


def test_streamed_responses_are_registered_in_catalog(spark, data_dirs, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(Path(data_dirs["awkward"]) / "landed_files.parquet", landing_dir)
    command = [
        "stream",
        "trade-responses",
        "--input",
        str(landing_dir),
        "--catalog-prefix",
        "live",
    ]
    assert cli.main([*command, "--warehouse", str(tmp_path / "warehouse")]) == 0
    records_df = spark.table("live_silver.streamed_trade").drop("file_id")
    assert_matches_statement(records_df, data_dirs["awkward"], "clean_trade")


def test_each_response_is_loaded_exactly_once(spark, deliver, warehouse, data_dirs):
    for chunk_indices in ([2, 0], [1], []):
        deliver("landed_files", responses.load_trade_responses, chunk_indices)
    records_df = spark.read.parquet(warehouse.path(*responses.RECORDS_TABLE))
    assert_matches_statement(
        records_df.drop("file_id"), data_dirs["awkward"], "clean_trade"
    )
    file_summaries = responses.summarise_loads_per_file(warehouse).collect()
    assert sum(row.rows_written for row in file_summaries) == records_df.count()

    skipped_df = spark.read.parquet(warehouse.path(*responses.SKIPPED_TABLE)).select(
        "file_id", "status"
    )
    statuses = run_sql_statement(data_dirs["awkward"], "response_load_report")
    assert_same_rows(
        skipped_df.collect(),
        [
            (file_id, status)
            for file_id, feed, status, count in statuses
            if feed == "trade" and not count
        ],
    )


@pytest.mark.parametrize(
    ("table", "consume", "stored", "sql"),
    [
        ("trade_flows", totals.keep_trade_totals, totals.trade_totals, TRADE_TOTALS),
        (
            "monthly_sales",
            totals.keep_segment_totals,
            totals.segment_totals,
            SEGMENT_TOTALS,
        ),
    ],
    ids=["trade", "segments"],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, deliver, warehouse, data_dirs, monkeypatch, table, consume, stored, sql
):
    original_merge = KeyedTable.merge

    def crash_after_merging(*args):
        original_merge(*args)
        raise InterruptedError

    deliver(table, consume, [1])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", crash_after_merging)
        deliver(table, consume, [2])
    (query,) = deliver(table, consume, [0])

    _, expected = run_duckdb(data_dirs["awkward"], with_dependencies(sql))
    assert_same_rows(stored(warehouse).read().collect(), expected)
    assert "rocksdb" in query.lastProgress.json
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_SETTINGS)


def test_stopped_stream_resumes_from_cli(spark, warehouse, data_dirs, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    monthly_sales = pq.read_table(Path(data_dirs["awkward"]) / "monthly_sales.parquet")

    def count_processed_records():
        return sum(
            row.return_count
            for row in totals.segment_totals(warehouse).read().collect()
        )

    pq.write_table(monthly_sales[:100], landing_dir / "first.parquet")
    stream_df = read_landing_stream(spark, str(landing_dir), "monthly_sales")
    (query,) = totals.keep_segment_totals(stream_df, warehouse, interval="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert count_processed_records() == 100

    pq.write_table(monthly_sales[100:], landing_dir / "rest.parquet")
    command = [
        "stream",
        "segment-totals",
        "--input",
        str(landing_dir),
        "--warehouse",
        warehouse.root,
    ]
    assert cli.main(command) == 0
    assert count_processed_records() == len(monthly_sales)
