-- uses: sales_series
WITH RECURSIVE steps AS (
    SELECT market_id, year_start, units_sold AS y, lead(units_sold) OVER years AS next_y,
           row_number() OVER years AS step
    FROM sales_series
    WINDOW years AS (PARTITION BY market_id ORDER BY year_start)
), smoothed AS (
    SELECT *, y::DOUBLE AS level, (next_y - y)::DOUBLE AS trend, NULL::DOUBLE AS prediction
    FROM steps WHERE step = 1 AND next_y IS NOT NULL
    UNION ALL
    SELECT s.*, 0.5 * s.y::DOUBLE + 0.5 * (p.level + p.trend) AS new_level,
           0.3 * (new_level - p.level) + 0.7 * p.trend, p.level + p.trend
    FROM smoothed p JOIN steps s ON s.market_id = p.market_id AND s.step = p.step + 1
)
SELECT market_id, year_start, 'fitted' AS kind, y AS actual, level, trend, prediction FROM smoothed
UNION ALL
SELECT market_id, year_start + h, 'forecast', NULL, NULL, NULL, level + h * trend
FROM (SELECT *, unnest([1, 2]) AS h FROM smoothed WHERE next_y IS NULL)
