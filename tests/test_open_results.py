"""Brute-force checks for queries that have more than one valid result."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from furrow.plans.reports.queries import (
    approx_median_income_flag,
    approx_unit_value_medians,
)
from furrow.plans.silver import supply
from furrow.plans.silver.queries import silver_trade_flows
from furrow.sources.tables import read_tables
from tests.support import assert_matches_statement, assert_same_rows, run_duckdb

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


def assert_is_median(median, values):
    values = sorted(values)
    min_rank = bisect_left(values, median) + 1
    max_rank = bisect_right(values, median)
    tolerance = 1 + len(values) / 10_000
    assert min_rank <= max_rank, "the median is not one of the values"
    assert min_rank - tolerance <= math.ceil(len(values) / 2) <= max_rank + tolerance


def test_trade_flows_keep_one_source_row_per_key(spark, data_dirs, tables):
    flows = silver_trade_flows(spark, data_dirs[tables])
    non_key_columns = ["net_weight_kg", "primary_value_usd"]
    assert_matches_statement(
        flows.drop(*non_key_columns), data_dirs[tables], "named_trade_lines"
    )

    keys = [
        "year",
        "reporter_m49",
        "flow_code",
        "partner_m49",
        "fob_value_usd",
        "quantity_units",
    ]
    columns = ", ".join([*supply.TRADE_LINE_KEYS, "net_wgt_kg", "primary_value_usd"])
    _, source_rows = run_duckdb(data_dirs[tables], f"SELECT {columns} FROM trade_flows")
    assert set(map(tuple, flows.select(*keys, *non_key_columns).collect())) <= set(
        source_rows
    )


def test_trade_flows_do_not_depend_on_row_order(spark, data_dirs, tables):
    lines, codes = read_tables(spark, data_dirs[tables], "trade_flows", "country_codes")
    reordered = lines.repartition(5).sortWithinPartitions("net_wgt_kg", ascending=False)
    assert_same_rows(
        supply.trade_flows(reordered, codes).collect(),
        supply.trade_flows(lines, codes).collect(),
    )


def test_income_flags_use_global_median(spark, data_dirs, tables):
    rows = approx_median_income_flag(spark, data_dirs[tables]).collect()
    _, incomes = run_duckdb(
        data_dirs[tables],
        "SELECT zone_id, observation_date, value FROM index_series WHERE series_id = 'farm_income'",
    )
    assert_same_rows([row[:3] for row in rows], incomes)
    medians = {row.median_income for row in rows}
    assert len(medians) <= 1
    for median in medians:
        assert_is_median(median, [row.value for row in rows if row.value is not None])
    for row in rows:
        expected = None if row.value is None else row.value >= row.median_income
        assert row.high_income_flag is expected


def test_unit_value_medians_and_counts(spark, data_dirs, tables):
    _, lines = run_duckdb(
        data_dirs[tables],
        """
        SELECT DISTINCT year, reporter_code, round(fob_value_usd / qty), partner_code,
                        fob_value_usd, qty
        FROM trade_flows WHERE flow_code = 'X' AND qty > 0 AND fob_value_usd IS NOT NULL
        """,
    )
    groups = defaultdict(list)
    for year, reporter, unit_value, *_ in lines:
        groups[year, reporter].append(unit_value)

    rows = approx_unit_value_medians(spark, data_dirs[tables]).collect()
    assert_same_rows([row[:2] for row in rows], groups)
    for row in rows:
        values = groups[row.year, row.reporter_code]
        assert row.line_count == len(values)
        assert_is_median(row.median_usd_per_unit, values)
        assert row.lines_at_or_above == sum(
            value >= row.median_usd_per_unit for value in values
        )
