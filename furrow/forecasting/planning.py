"""Planning forecasts: horsepower segment mix and sales upside in under-mechanised markets."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    try_divide,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
)

from furrow.forecasting.series import FALLBACK_GROWTH, Series
from furrow.functions.columns import record, explode_records
from furrow.functions.numeric import rounded_quotient, truncate_to_long
from furrow.operators.reshape import unpivot_segments
from furrow.operators.totals import with_group_totals
from furrow.plans.markets import get_latest_reports
from furrow.plans.silver.sales import BANDS

# Planned market totals and segment shares for the next two years.
PLANNED_TOTALS = (940_000, 960_000)
PLANNED_SHARES = {
    "Below 30 HP": (0.050, 0.049),
    "30-40 HP": (0.443, 0.440),
    "41-50 HP": (0.298, 0.300),
    "51-60 HP": (0.124, 0.125),
    "Above 60 HP": (0.085, 0.086),
}


def segment_mix_forecast(
    reports: DataFrame,
    totals: Sequence[int] = PLANNED_TOTALS,
    recent_from: int = 2022,
    recent_weight: int = 2,
    segments: Mapping[str, str] = BANDS,
) -> DataFrame:
    """Forecast each market's segment mix as the recency-weighted mean of its yearly shares.

    The mix is applied to one planned total per forecast step. Shares are stored as integer
    thousandths of a percent to keep the arithmetic exact.
    """
    year_units = sum(zeroifnull(col(name).cast("bigint")) for name in segments.values())
    yearly_df = get_latest_reports(reports, "year").withColumn("year_units", year_units)
    shares_df = unpivot_segments(
        yearly_df, ["market_id", "year", "year_units"], segments, "segment", "units"
    ).withColumn(
        "share", rounded_quotient(col("units").cast("bigint") * 100_000, "year_units")
    )
    recency_weight = when(col("year") >= recent_from, recent_weight).otherwise(1)
    weight = when(col("share").isNotNull(), recency_weight)
    mean_shares_df = shares_df.groupBy("market_id", "segment").agg(
        rounded_quotient(F.sum(weight * col("share")), F.sum(weight)).alias("weighted"),
        rounded_quotient(F.sum("share"), count("share")).alias("plain"),
    )
    return mean_shares_df.select(
        "market_id",
        "segment",
        (col("weighted") / 1000).alias("forecast_share_pct"),
        (col("plain") / 1000).alias("avg_share_pct"),
        *(
            rounded_quotient(col("weighted") * total, lit(100_000)).alias(
                f"step{step}_units"
            )
            for step, total in enumerate(totals, start=1)
        ),
    )


def segment_plan(
    series: Series,
    shares: Mapping[str, Sequence[float]] = PLANNED_SHARES,
    growth: float = FALLBACK_GROWTH,
) -> DataFrame:
    """Compound each series' last value per step and allocate it by that step's segment shares."""
    records, total = [], col("last.value")
    for step, step_shares in enumerate(zip(*shares.values(), strict=True), start=1):
        total = total * growth
        records += [
            record(
                step=lit(step),
                segment=lit(name),
                total_forecast=total,
                share=lit(share),
            )
            for name, share in zip(shares, step_shares)
        ]
    plan_df = series.summarise(last=series.last_point()).select(
        "*", explode_records(records)
    )
    return plan_df.select(
        *series.keys,
        "step",
        "segment",
        (col("last.period") + col("step")).alias(series.period),
        "total_forecast",
        "share",
        truncate_to_long(col("total_forecast") * col("share")).alias("units"),
    )


def penetration_upside(
    markets: DataFrame, market_total: int = 912_000, uplift: float = 1.6, years: int = 2
) -> DataFrame:
    """Estimate each market's sales at benchmark vehicle density and after ``years`` at its CAGR.

    Each unit count is truncated to an integer before it is used in later calculations.
    """
    current_units = col("current_units_est")
    density_ratio = try_divide("vehicles_per_kha", "national_avg_kha")
    headroom = when(density_ratio < 1, try_divide(lit(1), density_ratio)).when(
        density_ratio >= 1, 1.0
    )
    growth_factor = math.prod([1 + col("cagr_forecast_pct") / 100] * years)
    upside_df = (
        markets.withColumn(
            "current_units_est", truncate_to_long(col("share_pct") / 100 * market_total)
        )
        .withColumn(
            "potential_units", truncate_to_long(headroom * current_units * uplift)
        )
        .select(
            "market_id",
            "zone_id",
            "state",
            "current_units_est",
            "potential_units",
            try_subtract("potential_units", current_units).alias("upside_units"),
            truncate_to_long(current_units * growth_factor).alias("projected_units"),
        )
    )
    return with_group_totals(
        upside_df, ["zone_id"], {"zone_upside_units": try_sum("upside_units")}
    )
