"""Test column expressions against hand-calculated values."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from furrow.functions import (
    display,
    fiscal,
    labels,
    numeric,
    parsing,
    statistics,
    windows,
)
from tests.support import evaluate, create_df


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def evaluate_over_series(spark, build_expression, values):
    df = create_df(
        spark, "key int, t int, v bigint", [(1, t, v) for t, v in enumerate(values)]
    )
    window = windows.series_window(["key"], "t")
    return [
        row[1] for row in sorted(df.select("t", build_expression(window)).collect())
    ]


def test_percent_of_returns_null_for_zero_divisor_or_null_input(spark):
    pairs = [(154_823, 245_620), (1, 16), (5, 0), (None, 3)]
    percentages = evaluate(
        spark, numeric.percent_of("a", "b", 1), "a int, b int", pairs
    )
    assert percentages == [63.0, 6.3, None, None]


def test_percent_change_does_not_overflow_on_extreme_values(spark):
    change = numeric.percent_change("a", "b", 2)
    assert evaluate(
        spark, change, "a bigint, b bigint", [(-(2**63), 2**63 - 1)]
    ) == [-200.0]


def test_round_to_integer_matches_spark_round(spark):
    values = [
        0.5,
        1.5,
        2.5,
        -0.5,
        -2.5,
        -0.2,
        0.49999999999999994,
        2.0**52 + 1,
        1e300,
        None,
    ]
    actual = evaluate(spark, numeric.round_to_integer(col("v")), "v double", values)
    assert repr(actual) == repr(evaluate(spark, F.round("v"), "v double", values))


def test_truncate_to_long_rounds_toward_zero_and_returns_null_on_overflow(spark):
    assert evaluate(
        spark, numeric.truncate_to_long("v"), "v double", [2.7, -2.7, 1e30]
    ) == [2, -2, None]


def test_unit_value_requires_positive_quantity(spark):
    rows = [(5.0, 2), (5.0, 0), (5.0, -1), (None, 1)]
    values = evaluate(spark, numeric.unit_value("v", "q"), "v double, q int", rows)
    assert values == [3.0, None, None, None]


def test_row_total_prefers_reported_total(spark):
    rows = [(1, 2, 9), (2**31 - 1, 1, None), (1, None, None)]
    total = numeric.row_total(["a", "b"], reported="r")
    assert evaluate(spark, total, "a int, b int, r int", rows) == [9, 2**31, None]


def test_exact_ratio_avoids_double_rounding(spark):
    pairs = [
        ("1.005", "1"),
        ("-1.005", "1"),
        ("1.004999999", "1"),
        ("2", "-3"),
        ("1e20", "7e18"),
    ]
    pairs = [(Decimal(a), Decimal(b)) for a, b in pairs]
    schema = "a decimal(38,9), b decimal(38,9)"
    ratios = evaluate(spark, numeric.exact_ratio("a", "b", 2), schema, [*pairs, (1, 0)])
    expected = [
        float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in pairs
    ]
    assert ratios == [*expected, None]


def test_exact_aggregates_avoid_floating_point_error(spark):
    df = create_df(spark, "v double", [(0.1,)] * 10 + [(None,)])
    result = df.agg(numeric.exact_sum("v"), numeric.exact_mean("v")).first()
    assert tuple(result) == (1.0, 0.1)


def test_exact_aggregates_handle_extreme_magnitudes(spark):
    df = create_df(
        spark, "v double, n int", [(1e300, 2), (0.1, 3), (-2e300, 1), (0.2, 0)]
    )
    result = df.agg(numeric.exact_sum("v", times="n"), numeric.exact_mean("v")).first()
    assert tuple(result) == (0.3, -2.5e299)


def test_pearson_uses_complete_pairs_and_requires_nonzero_variance(spark):
    rows = [(1, 1, 2.0), (1, 2, 4.0), (1, 3, 6.0), (1, 9, None), (3, 1, 1.0)]
    rows += [(2, x, 0.1) for x in range(50)]
    groups = create_df(spark, "key int, x int, y double", rows).groupBy("key")
    assert dict(groups.agg(statistics.pearson("x", "y", 4)).collect()) == {
        1: 1.0,
        2: None,
        3: None,
    }


def test_growth_and_moving_averages(spark):
    sales = [276_000, 302_000, 346_000]
    assert evaluate_over_series(spark, lambda w: windows.growth_pct("v", w), sales) == [
        None,
        9.42,
        14.57,
    ]
    assert evaluate_over_series(
        spark, lambda w: windows.period_delta("v", w), sales
    ) == [None, 26_000, 44_000]
    assert evaluate_over_series(
        spark, lambda w: windows.centered_average("v", w), sales
    ) == [289e3, 308e3, 324e3]
    trailing = evaluate_over_series(
        spark, lambda w: windows.trailing_average("v", w, 3), sales
    )
    assert trailing == [276e3, 289e3, 308e3]


def test_rolling_cagr_requires_positive_base(spark):
    sales = [735_000, 0, 10, 1, 1, 912_000, 5, -5]
    rates = evaluate_over_series(spark, lambda w: windows.rolling_cagr("v", w), sales)
    assert rates == [None] * 5 + [4.41, None, None]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parsing.parse_integer,
            {" 12\t": 12, "-3": -3, "1.0": None, "3000000000": None, "": None},
        ),
        (
            parsing.parse_whole,
            {"9007199254740993": 9007199254740993, "1.2E1": 12, "1.5": None},
        ),
        (
            parsing.parse_decimal,
            {" .5": 0.5, ".": None, "NaN": None, "1d": None, "1e999": None},
        ),
        (
            parsing.parse_date,
            {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2020-1": None},
        ),
    ],
)
def test_strict_parsing(spark, parse, cases):
    assert evaluate(spark, parse("text"), "text string", [*cases, None]) == [
        *cases.values(),
        None,
    ]


def test_parse_range_extracts_first_range(spark):
    texts = ["11-22 HP", "about 5 - 9, some 30-40", "20–75 HP", "1-99999999999", "Any"]
    bounds = evaluate(spark, array(*parsing.parse_range("text")), "text string", texts)
    assert bounds == [[11, 22], [5, 9], [None, None], [1, None], [None, None]]


def test_case_when_returns_first_match(spark):
    tiers = labels.case_when({"top": col("v") >= 15, "middle": col("v") >= 5}, "rest")
    shares = [15, 5, 4.99, None]
    assert evaluate(spark, tiers, "v double", shares) == [
        "top",
        "middle",
        "rest",
        "rest",
    ]


def test_flags_and_recoding(spark):
    texts = ["Provisional", "PROVISIONAL", None]
    flag = labels.contains_any("t", ["Provisional", "YTD"])
    assert evaluate(spark, flag, "t string", texts) == [True, False, None]
    recoded = labels.recode("t", {"Provisional": "draft"})
    assert evaluate(spark, recoded, "t string", texts) == ["draft", "PROVISIONAL", None]
    assert evaluate(spark, labels.is_selected("t", []), "t string", texts) == [True] * 3


def test_dominant_label_breaks_ties_by_column_order(spark):
    label = labels.dominant_label({"A": "a", "B": "b", "C": "c"})
    rows = [
        (2, 2, 2),
        (1, 2, 2),
        (1, 2, 3),
        (None, 2, 1),
        (9, None, 1),
        (None, None, None),
    ]
    assert evaluate(spark, label, "a int, b int, c int", rows) == list("ABCBCC")


def test_surrogate_key_is_null_if_any_part_is_null(spark):
    key = labels.surrogate_key("a", "b")
    assert evaluate(spark, key, "a string, b int", [("x", 7), (None, 7)]) == [
        "x_7",
        None,
    ]


def test_fiscal_years_and_labels(spark):
    texts = ["2023-24", " 1999-00", "2023/24"]
    assert evaluate(spark, fiscal.fiscal_to_year("t"), "t string", texts) == [
        2023,
        1999,
        None,
    ]
    assert evaluate(
        spark, fiscal.fiscal_to_year("t", "end"), "t string", texts[:1]
    ) == [2024]
    assert evaluate(spark, fiscal.short_fiscal_label("t"), "t string", texts[2:]) == [
        "FY23-24"
    ]
    fiscal_labels = evaluate(spark, fiscal.fiscal_label("y"), "y int", [1999, 2025])
    assert fiscal_labels == ["1999-00", "2025-26"]


@pytest.mark.parametrize("start", [1, 4, 10])
def test_fiscal_month_conversion_round_trips(spark, start):
    months = list(range(1, 13))
    round_trip = fiscal.calendar_month(fiscal.fiscal_month("m", start), start)
    assert evaluate(spark, round_trip, "m int", months) == months
    assert evaluate(spark, fiscal.fiscal_month("m", start), "m int", [start]) == [1]
    end_year = fiscal.fiscal_start_year(lit(2024), "m", start) + int(start > 1)
    years = evaluate(spark, fiscal.calendar_year(end_year, "m", start), "m int", months)
    assert years == [2024] * 12


def test_month_dates_labels_and_seasons(spark):
    months = [(2024, 7), (2024, 13), (999, 2)]
    schema = "y int, m int"
    start_dates = evaluate(spark, fiscal.month_start("y", "m"), schema, months)
    assert start_dates == [date(2024, 7, 1), None, date(999, 2, 1)]
    assert evaluate(spark, fiscal.month_label("y", "m"), schema, months) == [
        "Jul 2024",
        None,
        None,
    ]
    seasons = evaluate(
        spark, fiscal.season_of("m", fiscal.DEMAND_SEASONS), schema, months
    )
    assert seasons == ["HIGH", "MEDIUM", "LOW"]


@pytest.mark.parametrize(
    ("show", "cases"),
    [
        (display.lakh_text, {912_500: "9.13L", 100_500: "1.01L", -1: "-0.00L"}),
        (display.signed_percent_text, {2.45: "+2.5%", -0.0: "+0.0%", -0.01: "-0.0%"}),
        (display.grouped_text, {912_000.5: "912,001", -2.5: "-3"}),
        (display.billions_text, {1234.567: "$1,234.567B", 0.05: "$0.050B"}),
    ],
)
def test_number_formatting(spark, show, cases):
    assert evaluate(spark, show("v"), "v double", [*cases, None]) == [
        *cases.values(),
        None,
    ]
