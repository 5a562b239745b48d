-- uses: market_growth
SELECT ['country_year', 'country', 'year'][grouping(country, year) + 1] AS level, country, year,
       sum(units_sold)::BIGINT AS total_units_sold,
       sum(units_sold_thousands::DECIMAL(38, 1))::DOUBLE AS total_units_sold_thousands,
       sum(yoy_pct::DECIMAL(38, 2))::DOUBLE / count(yoy_pct) AS avg_yoy_growth,
       count(DISTINCT country) AS country_count
FROM market_growth
GROUP BY GROUPING SETS ((country), (year), (country, year))
