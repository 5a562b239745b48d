"""Price indices and farm income compared with sales in the home and peer countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, when

from furrow.functions.labels import case_when
from furrow.functions.windows import growth_pct, series_window
from furrow.operators.correlation import compute_pairwise_correlations
from furrow.operators.reshape import pivot_entities
from furrow.plans.gold.volumes import market_totals
from furrow.plans.markets import HOME_COUNTRY, PEER_COUNTRY
from furrow.plans.silver.economy import FIRST_YEAR, LAST_YEAR, MAIN_INDICES

# Upper and lower thresholds of the "Normal" band for YoY equipment price change, in percent.
HIGH_PRICE_GROWTH, PRICE_DECLINE = 5, -2

SALES_AND_PRICES = (
    ("home_units", "avg_farm_equip_ppi"),
    ("home_units", "net_farm_income_bn_usd"),
    ("home_units", "avg_corn_ppi"),
    ("home_units", "avg_wheat_ppi"),
    ("peer_units", "avg_farm_equip_ppi"),
    ("peer_units", "net_farm_income_bn_usd"),
)


def price_vs_sales(
    indices: DataFrame,
    unified_sales: DataFrame,
    home_country: str = HOME_COUNTRY,
    peer_country: str = PEER_COUNTRY,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Join each zone's yearly indices to home and peer sales, adding a price band and income flag.

    Sales are broadcast because they have at most one row per year in the range.
    """
    country_by_col = {"home_units": home_country, "peer_units": peer_country}
    sales_filter = col("country").isin(home_country, peer_country) & col(
        "year"
    ).between(first_year, last_year)
    sales = pivot_entities(
        market_totals(unified_sales).where(sales_filter),
        ["year"],
        "country",
        "units_sold",
        country_by_col,
    )
    zone_window = series_window(["zone_id"], "year")
    price_growth = col("avg_farm_equip_ppi_yoy_pct")
    price_bands = {
        "High PPI Growth": price_growth > HIGH_PRICE_GROWTH,
        "PPI Decline": price_growth < PRICE_DECLINE,
    }
    income_col = "net_farm_income_bn_usd"
    median_income = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {income_col})")
    return indices.join(broadcast(sales), "year", "left").select(
        "zone_id",
        "year",
        *country_by_col,
        *MAIN_INDICES,
        price_growth.alias("farm_equip_ppi_yoy_pct"),
        col(f"{income_col}_yoy_pct").alias("farm_income_yoy_pct"),
        *(
            growth_pct(name, zone_window).alias(f"{name}_yoy_pct")
            for name in country_by_col
        ),
        case_when(price_bands, default="Normal").alias("ppi_band"),
        (col(income_col) >= median_income.over(Window.partitionBy("zone_id"))).alias(
            "high_farm_income_flag"
        ),
    )


def sales_correlations(prices_and_sales: DataFrame) -> DataFrame:
    """Correlate sales with each index per zone, over years with home sales and equipment prices."""
    is_comparable = (
        col("home_units").isNotNull() & col("avg_farm_equip_ppi").isNotNull()
    )
    masked = prices_and_sales.withColumns(
        {name: when(is_comparable, col(name)) for name in ("home_units", "peer_units")}
    )
    correlations = compute_pairwise_correlations(
        masked, ["zone_id"], SALES_AND_PRICES, places=4
    )
    return correlations.withColumnsRenamed({"x": "sales_column", "y": "driver_column"})
