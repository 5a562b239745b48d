-- uses: silver_unified_sales
SELECT country, data_type, count(*) AS row_count, min(year) AS min_year, max(year) AS max_year,
       (sum(units_sold) FILTER (hp_category = 'all'))::BIGINT AS total_units
FROM silver_unified_sales
GROUP BY ALL
