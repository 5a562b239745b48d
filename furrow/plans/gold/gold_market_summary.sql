-- uses: silver_unified_sales
WITH countries AS (
    SELECT year, country, min(country_code) AS country_code, min(data_type) AS data_type,
           sum(units_sold)::BIGINT AS units
    FROM silver_unified_sales
    WHERE hp_category = 'all' AND units_sold > 0 AND year IS NOT NULL AND country IS NOT NULL
    GROUP BY year, country
), world AS (
    SELECT year, sum(units)::BIGINT AS global_units FROM countries GROUP BY year
), leaders AS (
    SELECT country FROM countries GROUP BY country ORDER BY sum(units) DESC, country LIMIT 5
), series AS (
    SELECT *, lag(units) OVER years AS previous, lag(units, 5) OVER years AS base
    FROM (
        SELECT * FROM countries
        UNION ALL
        SELECT year, 'World', 'WLD', 'aggregate', global_units FROM world
    )
    WINDOW years AS (PARTITION BY country, data_type = 'aggregate' ORDER BY year)
)
SELECT year, country, country_code, data_type, units AS units_sold, global_units,
       round((units / global_units * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS country_share_pct,
       round(((units - previous) / previous * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS yoy_growth_pct,
       round(((pow(units / base, 0.2) - 1) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS cagr_5yr_pct,
       data_type = 'aggregate' OR country IN (SELECT country FROM leaders) AS is_top5
FROM series JOIN world USING (year)
