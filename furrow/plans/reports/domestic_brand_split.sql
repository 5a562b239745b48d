-- uses: silver_brands
SELECT market_id, is_domestic_brand, count(*) AS num_brands,
       sum(market_share_2023_pct_norm::DECIMAL(38, 2))::DOUBLE AS total_share_pct
FROM silver_brands
GROUP BY ALL
