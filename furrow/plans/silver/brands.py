"""Brand shares within each market."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from furrow.functions.parsing import parse_range
from furrow.operators.joins import join_large_summary
from furrow.operators.ranking import compute_value_ranks_and_shares
from furrow.plans.markets import with_market

SHARE = "market_share_2023_pct"
NORMALISED_SHARE = "market_share_2023_pct_norm"


def rank_and_normalise_shares(
    brand_shares: DataFrame, markets: DataFrame, copies: str | None = None
) -> DataFrame:
    """Return ``rank``, normalised share and market country for each market and distinct share."""
    share_ranks = compute_value_ranks_and_shares(
        brand_shares, ["market_id"], SHARE, "rank", NORMALISED_SHARE, copies=copies
    )
    return with_market(share_ranks, markets, "country")


def rank_brands(brand_shares: DataFrame, markets: DataFrame) -> DataFrame:
    """Rank brands per market, normalise shares to sum to 100 and parse horsepower ranges.

    A market's residual share row is ranked like any other brand.
    """
    share_ranks = rank_and_normalise_shares(brand_shares, markets)
    return select_silver_brand_columns(
        join_large_summary(brand_shares, share_ranks, ["market_id", SHARE])
    )


def select_silver_brand_columns(brands: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the silver columns from raw brands joined to ``rank_and_normalise_shares`` output."""
    hp_min, hp_max = parse_range("hp_range_focus")
    return brands.select(
        "market_id",
        col("rank").cast("int").alias("market_share_rank"),
        "brand",
        "parent_company",
        "country_of_origin",
        (col("country_of_origin") == col("country")).alias("is_domestic_brand"),
        SHARE,
        NORMALISED_SHARE,
        "hp_range_focus",
        hp_min.alias("hp_min"),
        hp_max.alias("hp_max"),
        "key_models",
        "notes",
        *extra_cols,
    )
