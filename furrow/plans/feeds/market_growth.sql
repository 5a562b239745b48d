-- uses: clean_fiscal_sales
WITH yearly AS (
    SELECT market_id, 'fiscal' AS feed, calendar_year AS year, sum(units_sold)::BIGINT AS units
    FROM clean_fiscal_sales GROUP BY ALL
    UNION ALL
    SELECT market_id, 'monthly', year, sum(units_sold)::BIGINT FROM monthly_sales GROUP BY ALL
)
SELECT market_id, feed, year, country, units AS units_sold, NULL::DOUBLE AS market_value_usd,
       lag(units) OVER (PARTITION BY market_id, feed ORDER BY year) AS prev_units,
       round(((units - prev_units) / nullif(prev_units, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS yoy_pct,
       round((units / 1000)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS units_sold_thousands
FROM yearly LEFT JOIN markets USING (market_id)
WHERE year IS NOT NULL
