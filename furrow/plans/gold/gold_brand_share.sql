-- uses: silver_brands
SELECT market_id, market_share_rank, brand, parent_company, country_of_origin, is_domestic_brand,
       market_share_2023_pct, market_share_2023_pct_norm,
       round(sum(market_share_2023_pct_norm::TEXT::DECIMAL(38, 9)) OVER pareto, 2)::DOUBLE
           AS cumulative_share_pct,
       CASE WHEN market_share_2023_pct_norm >= 15 THEN 'Tier-1'
            WHEN market_share_2023_pct_norm >= 5 THEN 'Tier-2'
            ELSE 'Tier-3' END AS brand_tier,
       hp_min, hp_max, ((hp_min::BIGINT + hp_max + 1) // 2)::DOUBLE AS hp_midpoint, hp_range_focus,
       coalesce(hp_min || '–' || hp_max || ' HP', hp_range_focus) AS segment_label, key_models
FROM silver_brands
WINDOW pareto AS (
    PARTITION BY market_id ORDER BY market_share_2023_pct_norm DESC NULLS LAST, brand NULLS LAST
)
