"""Per-market checks that identify which series violate the silver gate's thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    inline_outer,
    lit,
    when,
)

from furrow.functions.columns import record
from furrow.functions.numeric import as_double, exact_sum
from furrow.operators.revisions import latest_per_key
from furrow.quality import gates
from furrow.quality.checks import is_near_100


def _run_market_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Run checks per market. ``checks`` maps names to (observed, pass condition) aggregates."""
    results = (
        record(
            check_name=lit(name),
            observed=as_double(observed),
            status=when(pass_condition, "PASS").otherwise("FAIL"),
        )
        for name, (observed, pass_condition) in checks.items()
    )
    results_df = df.groupBy("market_id").agg(array(*results).alias("results"))
    return results_df.select("market_id", inline_outer("results"))


def _run_share_checks(
    df: DataFrame, prefix: str, share_col: str, min_row_count: int, tolerance: float
) -> DataFrame:
    row_count = count("*")
    total_share = exact_sum(share_col)
    checks = {
        f"{prefix}_rows": (row_count, row_count >= min_row_count),
        f"{prefix}_sum": (total_share, is_near_100(total_share, tolerance)),
    }
    return _run_market_checks(df, checks)


def market_quality(
    reports: DataFrame, profile: DataFrame, brand_shares: DataFrame
) -> DataFrame:
    """Return one row per market and check, for the raw tables in which the market appears."""
    # Reports with a null year are not counted, but a market that has only those is still checked.
    units = col("total_units_sold")
    has_year = col("year_start").isNotNull()
    year_count = count_if(has_year)
    null_count = count_if(has_year & units.isNull())
    non_positive_count = count_if(has_year & (units <= 0))
    annual_df = _run_market_checks(
        latest_per_key(reports, ["market_id", "year_start"], "report_id"),
        {
            "annual_rows": (year_count, year_count >= gates.MIN_YEARS),
            "annual_no_nulls": (null_count, null_count == 0),
            "annual_positive": (non_positive_count, non_positive_count == 0),
        },
    )
    months_df = _run_share_checks(
        profile, "profile", "avg_share_pct", gates.MIN_MONTHS, gates.MONTH_SUM_TOLERANCE
    )
    brands_df = _run_share_checks(
        brand_shares,
        "brand",
        "market_share_2023_pct",
        gates.MIN_BRANDS,
        gates.BRAND_SUM_TOLERANCE,
    )
    all_passed = every(col("status") == "PASS").over(Window.partitionBy("market_id"))
    return (
        annual_df.union(months_df)
        .union(brands_df)
        .withColumn("market_passed", all_passed)
    )
