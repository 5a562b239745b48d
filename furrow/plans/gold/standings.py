"""League tables of exporting countries and of brands."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    rank,
    try_divide,
    when,
)

from furrow.functions.display import format_range
from furrow.functions.labels import case_when
from furrow.functions.numeric import (
    BILLION,
    as_double,
    split_exact_parts,
    exact_ratio,
    combine_exact_parts,
    round_to_integer,
    unit_value,
)
from furrow.operators.joins import join_large_summary
from furrow.operators.rollups import aggregate_by_level
from furrow.operators.totals import with_running_total
from furrow.plans.silver.brands import (
    NORMALISED_SHARE,
    SHARE,
    select_silver_brand_columns,
    rank_and_normalise_shares,
)
from furrow.plans.silver.supply import EXPORT, TRADE_LINE_KEYS, is_country, with_country

REPORTER = ("reporter_name", "reporter_iso2")

# The least share, in percent, of each brand tier but the lowest.
TIER_THRESHOLDS = {"Tier-1": 15, "Tier-2": 5}
LOWEST_TIER = "Tier-3"


def top_exporters(
    flows: DataFrame, excluded_partners: Collection[str] = ()
) -> DataFrame:
    """Exporting countries ranked by value, per year (``annual``) and overall (``cumulative``).

    All partners count by default. Pass ``AGGREGATE_CODES`` as ``excluded_partners`` if reporters
    state their world total beside their bilateral lines.
    """
    exports = flows.where(
        (col("flow_code") == EXPORT)
        & ~col("partner_iso2").isin(*excluded_partners).eqNullSafe(True)
    )
    return _rank_exporters(_aggregate_yearly_exports(exports, *REPORTER))


def top_exporters_from_raw(lines: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``top_exporters`` straight from raw customs lines. Only their sums meet the country names."""
    exports = (
        lines.where(col("flow_code") == EXPORT).select(*TRADE_LINE_KEYS).distinct()
    )
    priced = exports.withColumns(
        {
            "quantity_units": col("qty"),
            "usd_per_unit": unit_value("fob_value_usd", "qty"),
        }
    )
    yearly = _aggregate_yearly_exports(priced, "reporter_code")
    return _rank_exporters(with_country(yearly, country_codes, "reporter"))


def _aggregate_yearly_exports(exports: DataFrame, *reporter: str) -> DataFrame:
    decimals, huge = split_exact_parts("fob_value_usd")
    return exports.groupBy("year", *reporter).agg(
        F.sum(decimals).alias("decimals"),
        F.sum(huge).alias("huge"),
        F.sum("quantity_units").alias("quantity"),
        F.sum("usd_per_unit").alias("unit_values"),
        count("usd_per_unit").alias("priced_lines"),
    )


def _rank_exporters(yearly: DataFrame) -> DataFrame:
    sums = ("decimals", "huge", "quantity", "unit_values", "priced_lines")
    totals = aggregate_by_level(
        yearly.where(is_country("reporter_iso2", "reporter_name")),
        levels={"annual": ["year", *REPORTER], "cumulative": REPORTER},
        measures={name: F.sum(name) for name in sums},
    ).withColumn("value", combine_exact_parts(col("decimals"), col("huge")))
    # From here on there is one row per listed country and year, so plain windows are safe.
    league = Window.partitionBy("level", "year")
    ranked = totals.withColumns(
        {
            "export_rank": rank().over(league.orderBy(desc_nulls_last("value"))),
            "league_value": combine_exact_parts(
                F.sum("decimals").over(league), F.sum("huge").over(league)
            ),
        }
    )
    overall_leader = (col("level") == "cumulative") & (col("export_rank") <= 10)
    return ranked.select(
        col("level").alias("summary_type"),
        "year",
        *REPORTER,
        col("value").alias("total_fob_value_usd"),
        exact_ratio("value", lit(BILLION), 3).alias("total_fob_value_bn_usd"),
        col("quantity").alias("total_quantity_units"),
        F.round(try_divide("unit_values", "priced_lines")).alias("avg_usd_per_unit"),
        "export_rank",
        exact_ratio("value", "league_value", 2, times=100).alias("value_share_pct"),
        bool_or(overall_leader)
        .over(Window.partitionBy("reporter_iso2"))
        .alias("is_top10"),
    )


def brand_share(brands: DataFrame) -> DataFrame:
    """Brands with the share held by them and all larger ones, a tier and a horsepower label."""
    return _select_brand_share_columns(_with_cumulative_share(brands))


def brand_share_from_raw(brand_shares: DataFrame, markets: DataFrame) -> DataFrame:
    """``brand_share`` straight from the raw rows, which are read twice and joined once.

    Rank, rescaled share and running total all come from one fold to market, share and brand.
    """
    entry = ["market_id", SHARE, "brand"]
    # The filter keeps the count in every use of the fold, so that all share one scan and shuffle.
    entries = brand_shares.groupBy(*entry).count().where(col("count") > 0)
    standings = rank_and_normalise_shares(entries, markets, copies="count")
    ranked = join_large_summary(entries, standings, ["market_id", SHARE])
    brands = join_large_summary(
        brand_shares, _with_cumulative_share(ranked, copies="count"), entry
    )
    return _select_brand_share_columns(
        select_silver_brand_columns(brands, "cumulative_share_pct")
    )


def _with_cumulative_share(brands: DataFrame, copies: str | None = None) -> DataFrame:
    # Names order only the brands that add to the total. However many brands a market has, at most
    # 20,000 can have a share that does not round to zero, and all the others become one step.
    adds_to_total = col(NORMALISED_SHARE) != 0
    return with_running_total(
        brands.withColumn("tie_breaker", when(adds_to_total, col("brand"))),
        by=["market_id"],
        order={
            NORMALISED_SHARE: desc_nulls_last(NORMALISED_SHARE),
            "tie_breaker": asc_nulls_last("tie_breaker"),
        },
        value=NORMALISED_SHARE,
        name="cumulative_share_pct",
        copies=copies,
    )


def _select_brand_share_columns(pareto: DataFrame) -> DataFrame:
    tiers = {
        tier: col(NORMALISED_SHARE) >= floor for tier, floor in TIER_THRESHOLDS.items()
    }
    return pareto.select(
        "market_id",
        "market_share_rank",
        "brand",
        "parent_company",
        "country_of_origin",
        "is_domestic_brand",
        SHARE,
        NORMALISED_SHARE,
        "cumulative_share_pct",
        case_when(tiers, default=LOWEST_TIER).alias("brand_tier"),
        "hp_min",
        "hp_max",
        round_to_integer((as_double("hp_min") + col("hp_max")) / 2).alias(
            "hp_midpoint"
        ),
        "hp_range_focus",
        coalesce(format_range("hp_min", "hp_max", "HP"), "hp_range_focus").alias(
            "segment_label"
        ),
        "key_models",
    )
