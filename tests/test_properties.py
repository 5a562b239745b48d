"""Property-based tests that check invariants on generated inputs."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from furrow.functions import numeric, parsing
from furrow.plans.gold.standings import brand_share
from furrow.plans.silver.brands import rank_brands
from furrow.sources.tables import SCHEMAS
from tests.support import evaluate, create_df

# Each example runs a Spark job, so use a few examples with many values each.
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

amounts = st.decimals(-(10**12), 10**12, places=9)
divisors = st.decimals(1, 10**12, places=9) | st.decimals(-(10**12), -1, places=9)
doubles = st.floats(allow_nan=False, allow_infinity=False)


def lists_of(elements):
    return st.lists(elements, min_size=40, max_size=80)


@few_examples
@given(
    lists_of(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-20, 20).filter(bool))
    )
)
def test_rounded_quotient_rounds_half_away_from_zero(spark, pairs):
    results = evaluate(
        spark, numeric.rounded_quotient("a", "b"), "a bigint, b bigint", pairs
    )
    for (a, b), result in zip(pairs, results):
        error = abs(result - Fraction(a, b))
        assert error < 0.5 or (error == 0.5 and abs(result) > abs(Fraction(a, b)))


@few_examples
@given(lists_of(st.tuples(amounts, divisors)))
def test_exact_ratio_matches_decimal_arithmetic(spark, pairs):
    percent = numeric.exact_ratio("a", "b", 1, times=100)
    with localcontext() as context:
        context.prec = 60
        expected = [
            float((a * 100 / b).quantize(Decimal("0.1"), ROUND_HALF_UP))
            for a, b in pairs
        ]
    assert (
        evaluate(spark, percent, "a decimal(38,9), b decimal(38,9)", pairs) == expected
    )


@few_examples
@given(lists_of(doubles | st.integers(-999, 999).map(lambda n: n / 2)))
def test_round_to_integer_rounds_half_away_from_zero(spark, values):
    expected = [
        float(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert (
        evaluate(spark, numeric.round_to_integer(col("v")), "v double", values)
        == expected
    )


@few_examples
@given(lists_of(doubles))
def test_parse_decimal_round_trips_doubles(spark, values):
    assert (
        evaluate(spark, parsing.parse_decimal("t"), "t string", map(repr, values))
        == values
    )


@few_examples
@given(
    lists_of(st.tuples(st.integers(1, 4), st.sampled_from("abcé"), st.integers(1, 900)))
)
def test_cumulative_brand_share_increases_to_100_per_market(spark, rows):
    shares = [
        (m, brand, None, None, tenths / 10, None, None, None)
        for m, brand, tenths in rows
    ]
    brands = rank_brands(
        create_df(spark, SCHEMAS["brand_shares"], shares),
        create_df(spark, SCHEMAS["markets"], []),
    )
    results = brand_share(brands).collect()
    assert len(results) == len(rows)
    for market in {row.market_id for row in results}:
        market_rows = [row for row in results if row.market_id == market]
        market_rows.sort(key=lambda row: (-row.market_share_2023_pct_norm, row.brand))
        cumulative_shares = [row.cumulative_share_pct for row in market_rows]
        assert cumulative_shares == sorted(cumulative_shares)
        assert abs(cumulative_shares[-1] - 100) <= 0.005 * len(market_rows) + 1e-9
