-- uses: sales_series
WITH shown AS (
    SELECT market_id, year_start, units_sold, avg(units_sold) OVER (years ROWS 2 PRECEDING) AS ma3,
           if(year_start >= 2021, units_sold - lag(units_sold) OVER years, NULL) AS delta
    FROM sales_series
    WHERE year_start >= 2010
    WINDOW years AS (PARTITION BY market_id ORDER BY year_start)
)
SELECT market_id, last_year + 1 AS forecast_year, round(m + d) AS delta_forecast,
       round(top_ma3 * 1.018) AS ma3_forecast,
       round(m + d - s) AS lower_bound, round(m + d + s) AS upper_bound,
       round(d) AS avg_annual_delta, round(s) AS stddev_annual_delta
FROM (
    SELECT market_id, max(year_start) AS last_year, max(units_sold) AS m, max(ma3) AS top_ma3,
           avg(delta) AS d, stddev_samp(delta) AS s
    FROM shown GROUP BY market_id
)
