"""Tests that compare query output with hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from furrow.plans.gold import standings
from furrow.plans.silver.supply import AGGREGATE_CODES
from furrow.registry import all_queries
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows

QUERIES = all_queries()


def report(report_id, year, units):
    return (
        report_id,
        1,
        f"{year}-{year - 1999}",
        year,
        year + 1,
        units,
        "Census",
        None,
    )


def line(year, reporter, flow, partner, value, quantity, weight=1.0):
    return (year, reporter, flow, partner, weight, value, value, quantity, None)


TABLES = {
    "country_codes": [
        (0, "WLD", "World"),
        (1, "AV", "Avrenia"),
        (2, "BE", "Belmora"),
        (3, "CO", "Corvia"),
    ],
    "markets": [
        (
            1,
            7,
            "Quelask",
            "Avrenia",
            "AV",
            60.0,
            "31-40 HP",
            "Rye",
            2.5,
            40,
            70,
            *[None] * 4,
        ),
        (
            2,
            7,
            "Others",
            "Belmora",
            "BE",
            15.0,
            None,
            "Oats",
            9.0,
            None,
            10,
            *[None] * 4,
        ),
        (3, 7, "quelask", "Corvia", "CO", 25.0, *[None] * 9),
    ],
    "annual_sales": [
        report(1, 2019, 100_000),
        report(2, 2020, 150_000),
        report(3, 2020, 200_000),
        report(4, 2021, 300_000),
        report(5, 2022, 400_000),
    ],
    "segment_sales": [
        (1, 2, 2009, 1, 2, None, None, None, "Census"),
        (2, 2, 2022, 50_000, 30_000, 20_000, 5_000, None, "Census"),
        (3, 2, 2023, 40_000, 60_000, None, None, 100_000, "YTD"),
    ],
    "production": [
        (1, "Avrenia", "AV", 2023, 999, 0, 999, None),
        (3, "Korvia", "CO", 2023, 600_000, 100_000, 500_000, None),
    ],
    "month_profile": [
        (1, 1, "April", 60.0, "Any", None),
        (1, 10, "January", 40.0, "Any", None),
    ],
    "brand_shares": [
        (1, brand, None, "Avrenia", share, "20-45 HP", None, None)
        for brand, share in [
            ("Acre", 30.0),
            ("Bolt", 5.0),
            ("Colt", 5.0),
            ("Others", 40.0),
        ]
    ],
    "trade_flows": [
        line(2022, 1, "X", 2, 3e9, 1000),
        line(2022, 1, "X", 2, 3e9, 1000, weight=2.0),
        line(2023, 1, "X", 2, 1e9, 500),
        line(2023, 1, "M", 2, 0.1, 1),
        line(2023, 1, "X", 3, 2e9, 0),
        line(2023, 2, "X", 0, 1e9, 100),
        line(2023, 2, "M", 1, 1.1e9, 500),
        line(2023, 0, "X", 1, 9e9, 9),
        line(2023, 98, "X", 1, 5e8, 1),
        line(2023, 99, "X", 1, 2.5e8, 2),
    ],
    "index_series": [
        (7, "support_price", date(year, month, 1), float(value))
        for year, month, value in [
            (2019, 1, 10),
            (2020, 1, 10),
            (2020, 7, 30),
            (2021, 1, 60),
        ]
    ],
}

AVRENIA = ("Avrenia", "AV", "retail_sales")
BELMORA = ("Belmora", "BE", "retail_sales")
WORLD = ("World", "WLD", "aggregate")
# Maps each query name to the columns to compare, followed by the expected rows.
EXPECTED = {
    "gold_market_summary": (
        "*",
        (2020, *AVRENIA, 100_000, 100_000, 100.0, None, None, True),
        (2021, *AVRENIA, 200_000, 200_000, 100.0, 100.0, None, True),
        (2022, *AVRENIA, 300_000, 400_000, 75.0, 50.0, None, True),
        (2023, *AVRENIA, 400_000, 1_000_000, 40.0, 33.33, None, True),
        (2022, *BELMORA, 100_000, 400_000, 25.0, None, None, True),
        (2023, *BELMORA, 100_000, 1_000_000, 10.0, 0.0, None, True),
        (
            2023,
            "Corvia",
            "CO",
            "production_domestic",
            500_000,
            1_000_000,
            50.0,
            None,
            None,
            True,
        ),
        (2020, *WORLD, 100_000, 100_000, 100.0, None, None, True),
        (2021, *WORLD, 200_000, 200_000, 100.0, 100.0, None, True),
        (2022, *WORLD, 400_000, 400_000, 100.0, 100.0, None, True),
        (2023, *WORLD, 1_000_000, 1_000_000, 100.0, 150.0, None, True),
    ),
    "gold_top_exporters": (
        "*",
        ("annual", 2022, "Avrenia", "AV", 3e9, 3.0, 1000, 3e6, 1, 100.0, True),
        ("annual", 2023, "Avrenia", "AV", 3e9, 3.0, 500, 2e6, 1, 75.0, True),
        ("annual", 2023, "Belmora", "BE", 1e9, 1.0, 100, 1e7, 2, 25.0, True),
        ("cumulative", None, "Avrenia", "AV", 6e9, 6.0, 1500, 2.5e6, 1, 85.71, True),
        ("cumulative", None, "Belmora", "BE", 1e9, 1.0, 100, 1e7, 2, 14.29, True),
    ),
    "gold_brand_share": (
        "brand market_share_rank market_share_2023_pct_norm cumulative_share_pct brand_tier",
        ("Others", 1, 50.0, 50.0, "Tier-1"),
        ("Acre", 2, 37.5, 87.5, "Tier-1"),
        ("Bolt", 3, 6.25, 93.75, "Tier-2"),
        ("Colt", 3, 6.25, 100.0, "Tier-2"),
    ),
    "headline_kpis": (
        "*",
        ("world_units", 1, "2023", 1e6),
        ("world_yoy_pct", 1, "2023", 150.0),
        ("world_cagr_pct", 1, "2023", None),
        ("top_country_units", 1, "Corvia", 5e5),
        ("top_country_units", 2, "Avrenia", 4e5),
        ("top_country_units", 3, "Belmora", 1e5),
        ("top_country_share_pct", 1, "Corvia", 50.0),
        ("top_country_share_pct", 2, "Avrenia", 40.0),
        ("top_country_share_pct", 3, "Belmora", 10.0),
        ("peak_month_share_pct", 1, "April", 60.0),
        ("top_exporter_bn_usd", 1, "Avrenia", 6.0),
        ("top_exporter_share_pct", 1, "Avrenia", 85.71),
    ),
    "reporter_export_totals": (
        "*",
        (0, "WLD", "World", False, 9.0, 9),
        (1, "AV", "Avrenia", True, 6.0, 1500),
        (2, "BE", "Belmora", True, 1.0, 100),
        (98, None, None, False, 0.5, 1),
        (99, None, None, False, 0.25, 2),
    ),
    "export_market_reach": (
        "*",
        (1, "Avrenia", 2022, 1, 1, 2022, 0.0),
        (1, "Avrenia", 2023, 2, 1, 2022, 100.0),
    ),
    "bilateral_trade_balance": (
        "*",
        (2022, 1, "Avrenia", 2, "Belmora", 3e9, None, 3e9, None),
        (2023, 1, "Avrenia", 2, "Belmora", 1e9, 0.1, 999_999_999.9, 1.1e9),
        (2023, 1, "Avrenia", 3, "Corvia", 2e9, None, 2e9, None),
        (2023, 2, "Belmora", 1, "Avrenia", None, 1.1e9, -1.1e9, 0.1),
    ),
    "market_history_cards": ("*", (1, 2022, 400_000, 2019, 2022, 58.7, "Acre", 30.0)),
    "support_price_vs_sales": (
        "*",
        (1, 7, 2019, 100_000, 10.0, None),
        (1, 7, 2020, 200_000, 20.0, 100.0),
        (1, 7, 2021, 300_000, 60.0, 200.0),
    ),
    "support_price_correlation": ("*", (1, 7, 3, 0.945)),
    "recent_segment_trend": (
        "year units_sold share_pct yoy_segment_growth_pct",
        (2022, 50_000, 50.0, 4_999_900.0),
        (2022, 30_000, 30.0, 1_499_900.0),
        (2022, 20_000, 20.0, None),
        (2022, 5_000, 5.0, None),
        (2023, 40_000, 40.0, -20.0),
        (2023, 60_000, 60.0, 100.0),
        (2023, None, None, None),
        (2023, None, None, None),
    ),
    "latest_monthly_demand": (
        "fiscal_year month_label estimated_monthly_units",
        ("2022-23", "Apr 2022", 240_000),
        ("2022-23", "Jan 2023", 160_000),
    ),
    "segment_preference_by_state": (
        "*",
        (2, 7, "Others", 9.0, 2023, "<40HP", 40_000, 40.0, 40.0),
        (2, 7, "Others", 9.0, 2023, "40-100HP", 60_000, 60.0, 60.0),
        (2, 7, "Others", 9.0, 2023, "100+HP", None, None, None),
    ),
    "selected_segment_trend": (
        "*",
        (2, 2022, "40-100HP", 30_000, 30.0, 50_000),
        (2, 2022, "100+HP", 20_000, 20.0, 50_000),
        (2, 2023, "40-100HP", 60_000, 60.0, 60_000),
        (2, 2023, "100+HP", None, None, 60_000),
    ),
    "selected_states_profile": (
        "*",
        (7, 1, 2, "Others", 15.0, None, "Oats", 9.0, None, 10),
        (7, 2, 1, "Quelask", 60.0, "31-40 HP", "Rye", 2.5, 40, 70),
    ),
    "dashboard_drift_forecast": ("*", (1, 2023, 5e5, 305_400.0, 5e5, 5e5, 1e5, 0.0)),
    "forecast_comparison": (
        "*",
        (
            1,
            "2025-26",
            "324,730",
            "324,730",
            "700,000",
            "399,784",
            "4.00L",
            "3.68L – 4.32L",
        ),
        (
            1,
            "2026-27",
            "331,224",
            "331,224",
            "800,000",
            "424,979",
            "4.25L",
            "3.91L – 4.59L",
        ),
    ),
    "forecast_model_accuracy": ("*", (1, 3, "fallback", 23.5, 23.5, 1.0)),
    "country_forecast_from_gold": (
        "country is_world step year n_train hw_units ensemble_units trend_forecast ma3_forecast",
        ("Avrenia", False, 1, 2024, 2, 212_241, None, 644_444.0, 305_400.0),
        ("Avrenia", False, 2, 2025, 2, 216_486, None, None, None),
        ("World", True, 1, 2024, 2, 212_241, None, 2_166_667.0, 542_933.0),
        ("World", True, 2, 2025, 2, 216_486, None, None, None),
    ),
    "dashboard_views_refresh": (
        "*",
        ("latest_sales_card", 1, 2022, "4.00L", 100 / 3),
        ("selected_segment_mix", 2, 2023, "<40HP", 100.0),
        ("selected_segment_mix", 2, 2023, "100+HP", None),
        ("selected_segment_trend", 2, 2022, "<40HP", 50.0),
        ("selected_segment_trend", 2, 2022, "100+HP", 20.0),
        ("selected_segment_trend", 2, 2023, "<40HP", 40.0),
        ("selected_segment_trend", 2, 2023, "100+HP", None),
        ("selected_states_profile", 1, None, "Quelask", 60.0),
        ("selected_states_profile", 2, None, "Others", 15.0),
        ("selected_states_profile", 3, None, "quelask", 25.0),
        ("forecast_scenarios", 1, 2025, "2025-26", 7e5),
        ("forecast_scenarios", 1, 2026, "2026-27", 8e5),
        ("forecast_scenarios", 1, 2027, "2027-28", 9e5),
        ("forecast_scenarios", 1, 2028, "2028-29", 10e5),
        ("forecast_scenarios", 1, 2029, "2029-30", 11e5),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    columns, *expected = EXPECTED[name]
    assert_same_rows(
        QUERIES[name](spark, data_dir).select(*columns.split()).collect(), expected
    )


def test_top_exporters_ignores_excluded_partners(spark, data_dir):
    flows_df = QUERIES["silver_trade_flows"](spark, data_dir)
    rankings_df = standings.top_exporters(flows_df, excluded_partners=AGGREGATE_CODES)
    assert_same_rows(
        rankings_df.select("year", "reporter_name", "value_share_pct").collect(),
        [(year, "Avrenia", 100.0) for year in (2022, 2023, None)],
    )


def test_very_large_values_are_preserved_without_overflow(spark, tmp_path):
    records = [(2020, "M", 1e30), (2021, "X", 2e9), (2021, "X", 1e30)]
    body = ",".join(
        f'{{"period": {year}, "flowCode": "{flow}", "primaryValue": {value}}}'
        for year, flow, value in records
    )
    large_value_tables = {
        "trade_flows": [line(2023, 1, "X", 2, 3e30, 1), line(2023, 2, "X", 1, 1e30, 1)],
        "landed_files": [
            (1, "trade", None, "a", None, None, 200, None, f'{{"data": [{body}]}}')
        ],
    }
    data_dir = write_tables(tmp_path, TABLES | large_value_tables)

    def assert_query_rows(name, columns, expected):
        assert_same_rows(
            QUERIES[name](spark, data_dir).select(*columns).collect(), expected
        )

    assert_query_rows(
        "trade_flow_profile", ["total_fob_value_usd_m"], [(3e24,), (1e24,)]
    )
    assert_query_rows("latest_top_exporters", ["export_value_usd_bn"], [(1e21,)])
    shares = [(3e30, 75.0), (1e30, 25.0)]
    assert_query_rows(
        "gold_top_exporters", ["total_fob_value_usd", "value_share_pct"], shares * 2
    )


def test_value_chain_load_tolerates_files_with_mismatched_headers(spark, tmp_path):
    header = "stage,players,index_value_100,margin_pct"
    bodies = [f"{header}\nMill,Two,100,8\n", f"{header.title()}\nShop,Ten,x,y\n"]
    bodies += [f"a{n},b{n},c{n},d{n}\n1,2,3,4\n" for n in range(300)]
    files = [
        (n, "value_chain", 7, "a", *[None] * 4, body) for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, {"landed_files": files})
    stages_df = QUERIES["value_chain_inferred_load"](spark, data_dir).where(
        "file_id = 0"
    )
    assert_same_rows(stages_df.collect(), [(0, 7, "Mill", "Two", 100, 8)])
    assert (
        QUERIES["value_chain_measures"](spark, data_dir).where("stage = 'Mill'").count()
        == 1
    )
