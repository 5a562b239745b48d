SELECT market_id,
       (rank() OVER (PARTITION BY market_id ORDER BY share DESC NULLS LAST))::INT
           AS market_share_rank,
       brand, parent_company, country_of_origin, country_of_origin = country AS is_domestic_brand,
       market_share_2023_pct,
       round((share / nullif(total::DOUBLE, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS market_share_2023_pct_norm,
       hp_range_focus,
       try_cast(regexp_extract(hp_range_focus, '(\d+)\s*-\s*(\d+)', 1) AS INT) AS hp_min,
       try_cast(regexp_extract(hp_range_focus, '(\d+)\s*-\s*(\d+)', 2) AS INT) AS hp_max,
       key_models, notes
FROM (
    SELECT *, market_share_2023_pct AS share,
           sum(market_share_2023_pct::TEXT::DECIMAL(38, 9)) OVER (PARTITION BY market_id) AS total
    FROM brand_shares
)
LEFT JOIN markets USING (market_id)
