-- uses: silver_annual_sales, silver_segment_sales, silver_production
WITH retail AS (
    SELECT market_id, year_end AS year, 'all' AS hp_category, total_units_sold AS units_sold,
           'annual' AS source
    FROM silver_annual_sales
    UNION ALL
    SELECT market_id, year, unnest(['<40HP', '40-100HP', '100+HP', 'all']),
           unnest([under_40hp_units, hp40_to_100_units, over_100hp_units, total_units]), 'segment'
    FROM silver_segment_sales
)
SELECT market_id, year, country, country_code, 'retail_sales' AS data_type, hp_category,
       units_sold, source
FROM retail LEFT JOIN markets USING (market_id)
UNION ALL
SELECT market_id, year, country_name, country_code, 'production_domestic', 'all',
       domestic_sales_estimate, 'production'
FROM silver_production
WHERE market_id NOT IN (SELECT market_id FROM retail)
