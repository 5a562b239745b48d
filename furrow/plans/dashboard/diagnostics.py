"""Diagnostic metrics: sales compared with zone-level weather, prices, income and land use."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    map_from_arrays,
    regr_count,
    row_number,
    when,
)

from furrow.functions.statistics import pearson
from furrow.functions.windows import growth_pct, series_window
from furrow.operators.correlation import compute_pairwise_correlations
from furrow.operators.joins import join_summary
from furrow.operators.reshape import pivot_entities
from furrow.operators.series import compute_annual_means
from furrow.plans.dashboard.overview import FIRST_SHOWN, LAST_SHOWN


class DemandDriver(NamedTuple):
    """A published series that may explain sales ``lag_years`` later.

    ``inverse`` marks a series that is expected to correlate negatively with sales.
    """

    series_id: str
    lag_years: int = 0
    inverse: bool = False


DEMAND_DRIVERS = (
    DemandDriver("rainfall_mm"),
    DemandDriver("support_price"),
    DemandDriver("farm_income"),
    DemandDriver("vehicle_density", lag_years=1),
    DemandDriver("equip_ppi", inverse=True),
)
MIN_PAIRS = 3
SUPPORT_PRICE_SINCE = 2015


def _compute_yearly_means(
    index_series: DataFrame,
    series_ids: Collection[str],
    first_year: int,
    last_year: int | None,
) -> DataFrame:
    filtered = index_series.where(col("series_id").isin(*series_ids))
    keys = ["zone_id", "series_id"]
    means = compute_annual_means(
        filtered, keys, "observation_date", "value", first_year, last_year
    )
    return means.withColumnRenamed("year", "year_start")


def _pivot_series(means: DataFrame, series_ids: Collection[str]) -> DataFrame:
    columns = {series_id: series_id for series_id in series_ids}
    return pivot_entities(
        means, ["zone_id", "year_start"], "series_id", "mean", columns
    )


def _join_zone_metrics(
    sales: DataFrame, markets: DataFrame, zone_metrics: DataFrame, how: str
) -> DataFrame:
    sales_with_zone = sales.join(markets.select("market_id", "zone_id"), "market_id")
    return join_summary(sales_with_zone, zone_metrics, ["zone_id", "year_start"], how)


def driver_correlations(
    sales: DataFrame,
    markets: DataFrame,
    index_series: DataFrame,
    demand_drivers: Sequence[DemandDriver] = DEMAND_DRIVERS,
    first_year: int = FIRST_SHOWN,
    last_year: int = LAST_SHOWN,
) -> DataFrame:
    """Correlate each market's sales with each demand driver, ranked by ascending magnitude.

    ``raw_r`` is 0 with fewer than three pairs; ``pearson_r`` negates it for inverse drivers.
    """
    series_ids = [spec.series_id for spec in demand_drivers]
    lags = map_from_arrays(
        lit(series_ids), lit([spec.lag_years for spec in demand_drivers])
    )
    lagged_means = (
        _compute_yearly_means(index_series, series_ids, first_year, last_year)
        .withColumn("year_start", col("year_start") + lags[col("series_id")])
        .where(col("year_start").between(first_year, last_year))
    )
    joined = _join_zone_metrics(
        sales, markets, _pivot_series(lagged_means, series_ids), "left"
    )
    # Each market has few rows, so shuffling them is cheaper than shuffling partial aggregates.
    joined = joined.repartition("market_id")
    correlations = compute_pairwise_correlations(
        joined, ["market_id"], [(name, "units_sold") for name in series_ids], 3
    )

    raw_r = when(col("n") < MIN_PAIRS, 0.0).otherwise(col("pearson_r"))
    is_inverse = col("x").isin(
        [spec.series_id for spec in demand_drivers if spec.inverse]
    )
    magnitude_window = Window.partitionBy("market_id").orderBy(
        F.abs("pearson_r"), "driver"
    )
    return correlations.select(
        "market_id",
        col("x").alias("driver"),
        lags[col("x")].alias("lag_years"),
        "n",
        raw_r.alias("raw_r"),
        when(is_inverse, 0.0 - raw_r).otherwise(raw_r).alias("pearson_r"),
    ).withColumn("magnitude_order", row_number().over(magnitude_window))


def rainfall_vs_sales(
    sales: DataFrame,
    markets: DataFrame,
    index_series: DataFrame,
    first_year: int = FIRST_SHOWN,
) -> DataFrame:
    """Join market sales to zone rainfall, flagging rainfall deficits and flat or growing sales."""
    rainfall_col, normal_col = series_ids = ("rainfall_mm", "rainfall_normal_mm")
    weather = _pivot_series(
        _compute_yearly_means(index_series, series_ids, first_year, None), series_ids
    )
    prev_units = lag("units_sold").over(series_window(["market_id"], "year_start"))
    flagged_sales = sales.withColumn("sales_grew", col("units_sold") >= prev_units)
    sales_in_range = flagged_sales.where(col("year_start") >= first_year)
    return _join_zone_metrics(
        sales_in_range, markets, weather.where(col(rainfall_col).isNotNull()), "inner"
    ).select(
        "market_id",
        "zone_id",
        "year_start",
        "units_sold",
        rainfall_col,
        col(normal_col).alias("normal_mm"),
        (col(rainfall_col) < col(normal_col)).alias("deficit_flag"),
        "sales_grew",
    )


def support_price_vs_sales(
    sales: DataFrame,
    markets: DataFrame,
    index_series: DataFrame,
    first_year: int = SUPPORT_PRICE_SINCE,
) -> DataFrame:
    """Join market sales to the zone's crop support price and its year-over-year change."""
    zone_window = series_window(["zone_id"], "year_start")
    is_consecutive = lag("year_start").over(zone_window) == col("year_start") - 1
    prices = _compute_yearly_means(
        index_series, ["support_price"], first_year - 1, None
    ).select(
        "zone_id",
        "year_start",
        col("mean").alias("support_price"),
        when(is_consecutive, growth_pct("mean", zone_window, places=1)).alias(
            "price_hike_pct"
        ),
    )
    sales_in_range = sales.where(col("year_start") >= first_year)
    non_null_prices = prices.dropna(subset="support_price")
    return _join_zone_metrics(sales_in_range, markets, non_null_prices, "inner").select(
        "market_id",
        "zone_id",
        "year_start",
        "units_sold",
        "support_price",
        "price_hike_pct",
    )


def support_price_correlation(
    sales: DataFrame,
    markets: DataFrame,
    index_series: DataFrame,
    first_year: int = SUPPORT_PRICE_SINCE,
) -> DataFrame:
    """Correlate sales with the zone's support price for every known market that has sales."""
    prices = _compute_yearly_means(index_series, ["support_price"], first_year, None)
    joined = _join_zone_metrics(
        sales, markets, prices.select("zone_id", "year_start", "mean"), "left"
    )
    return joined.groupBy("market_id", "zone_id").agg(
        count("mean").alias("n"), pearson("mean", "units_sold", 3).alias("pearson_r")
    )


def land_mechanisation(
    index_series: DataFrame, first_year: int = FIRST_SHOWN, last_year: int = LAST_SHOWN
) -> DataFrame:
    """Correlate vehicle density with arable land area for every zone."""
    series_ids = ("arable_land_mha", "vehicle_density")
    yearly_means = _pivot_series(
        _compute_yearly_means(index_series, series_ids, first_year, last_year),
        series_ids,
    )
    correlations = yearly_means.groupBy("zone_id").agg(
        regr_count(*series_ids).alias("n"),
        pearson(*series_ids, places=3).alias("pearson_r"),
    )
    zones = index_series.select("zone_id").distinct()
    return zones.join(correlations, "zone_id", "left").fillna({"n": 0})
