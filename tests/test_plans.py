"""Tests for physical plan properties that the queries rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, when

from furrow.operators.joins import join_summary
from furrow.operators.ranking import rank_within, compute_value_ranks_and_shares
from furrow.operators.totals import with_group_totals, with_running_total
from furrow.plans.reports.sales import season_profile
from furrow.registry import all_queries
from tests.support import physical_plan

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}

QUERIES = all_queries()
LAZY_QUERIES = [
    name for name, query in QUERIES.items() if ".jobs." not in query.__module__
]
MODEL_FIT_QUERIES = {
    "holt_forecast",
    "holt_forecast_scenarios",
    "arima_forecast",
    "auto_arima_forecast",
    "adf_stationarity",
    "forecast_comparison",
    "forecast_model_accuracy",
}


@pytest.fixture
def plan(spark, data_dirs, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: physical_plan(QUERIES[name](spark, data_dirs["sample"]))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_joins_and_python_udfs_only_for_model_fitting(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
    )
    assert plan_text.count("ArrowEvalPython") == (name in MODEL_FIT_QUERIES)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("gold_top_exporters", "EqualTo(flow_code,X)"),
        ("index_annual_averages", "GreaterThanOrEqual(observation_date,2000-01-01)"),
        ("clean_trade", "EqualTo(http_status,200)"),
        ("clean_fiscal_sales", "EqualTo(vehicle_type,Haulers)"),
        ("linear_forecast", "LessThanOrEqual(year_start,2022)"),
    ],
)
def test_predicate_pushdown(plan, name, pushed):
    assert pushed in plan(name)


def test_unused_columns_are_pruned(plan):
    assert "net_wgt_kg" not in plan("gold_top_exporters")
    assert "fiscal_year" not in plan("holt_forecast")


def test_trade_flows_are_deduplicated_without_sorting(plan):
    assert "Sort" not in plan("silver_trade_flows")


@pytest.mark.parametrize(
    "name", ["clean_trade", "latest_top_exporters", "silver_land_use"]
)
def test_landed_files_are_scanned_once_and_not_parsed_in_filters(plan, name):
    plan_text = plan(name)
    assert plan_text.count("landed_files.parquet") == 1
    assert not re.search(r"Filter .*(from_json|regexp_extract_all)", plan_text)


def test_market_summary_reuses_aggregation_exchange(spark, data_dirs):
    summary = QUERIES["gold_market_summary"](spark, data_dirs["sample"])
    summary.collect()
    assert re.search(r"ReusedExchange \[year#\d+, country#", physical_plan(summary))


def test_top_exporters_scans_country_codes_once(plan):
    assert plan("gold_top_exporters").count("country_codes.parquet") == 1


@pytest.mark.parametrize("name", ["silver_brands", "gold_brand_share"])
def test_brand_shares_are_scanned_twice(spark, data_dirs, configure, name):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    brands = QUERIES[name](spark, data_dirs["sample"])
    brands.collect()
    assert physical_plan(brands).count("brand_shares.parquet") == 2


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("silver_month_profile", set()),
        ("silver_production", {"coalesce(country_code, ), isnull(country_code)"}),
        ("silver_brands", {"market_id"}),
        ("gold_monthly_demand", set()),
        ("gold_brand_share", {"market_id"}),
    ],
)
def test_only_market_and_country_lookups_are_broadcast(spark, data_dirs, name, keys):
    result = QUERIES[name](spark, data_dirs["awkward"])
    assert result.collect()
    plan_text = re.sub(r"#\d+L?", "", physical_plan(result))
    assert set(re.findall(r"BroadcastHashJoin \[(.*?)\]", plan_text)) == keys


def test_share_ranking_windows_are_bucketed(plan):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specified", plan("silver_brands")
    )
    share_windows = [window for window in windows if "market_share_2023_pct" in window]
    assert share_windows and all("_bucket" in window for window in share_windows)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_totals(df, ["grp"], {"out": F.sum("v")}),
        lambda df: with_running_total(df, ["grp"], {"v": asc("v")}, "id", "out"),
        lambda df: rank_within(df, ["grp"], "v", "out"),
        lambda df: join_summary(
            df,
            compute_value_ranks_and_shares(df, ["grp"], "v", "out", "pct"),
            ["grp", "v"],
        ),
    ],
    ids=["group totals", "running total", "rank", "rank and share"],
)
def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(
    spark, configure, operator
):
    configure(SKEW_JOIN_SETTINGS)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    result = operator(spark.range(0, 30_000, 1, 8).withColumns({"grp": key, "v": key}))
    assert len(result.collect()) == 30_000
    assert "skew=true" in physical_plan(result)


def test_season_profile_uses_skew_join_for_market_with_many_distinct_shares(
    spark, configure
):
    configure(SKEW_JOIN_SETTINGS)
    row_id = col("id")
    profile = spark.range(0, 30_000, 1, 8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("market_id"),
        lit("HIGH").alias("season_group"),
        (row_id / 300).alias("avg_share_pct"),
    )
    annual = spark.range(0, 30_000, 1, 8).selectExpr(
        "id market_id", "10000 total_units_sold"
    )
    result = season_profile(annual, profile)
    assert min(result.collect()) == (0, "HIGH", 5000.0, 50.0, 1)
    assert "skew=true" in physical_plan(result)
