-- uses: sales_series
SELECT market_id, last_year + 1 AS forecast_year, round(peak * (1 + g / 100)) AS trend_forecast,
       round(top_ma3 * 1.018) AS ma3_forecast,
       round(g::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS avg_growth_pct
FROM (
    SELECT market_id, max(year_start) AS last_year, max(units_sold) AS peak, max(ma3) AS top_ma3,
           avg((units_sold - previous) / nullif(previous, 0) * 100 ORDER BY year_start)
               FILTER (year_start >= 2021) AS g
    FROM sales_series GROUP BY market_id
)
