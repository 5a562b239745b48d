-- uses: january_price_vs_sales
SELECT ['zone', 'year'][grouping(zone_id) + 1] AS level, zone_id, year,
       sum(ppi_value::DECIMAL(38, 2))::DOUBLE / count(ppi_value) AS avg_ppi,
       max(ppi_value) AS max_ppi,
       sum(units_thousands::DECIMAL(38, 1))::DOUBLE / count(units_thousands) AS avg_sales_thousands,
       sum(total_units)::BIGINT AS total_units
FROM january_price_vs_sales
GROUP BY GROUPING SETS ((zone_id), (year))
