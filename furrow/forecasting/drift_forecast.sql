-- uses: sales_series
SELECT market_id, last_year + 1 AS forecast_year, round(m + d) AS delta_forecast,
       round(top_ma3 * 1.018) AS ma3_forecast,
       round(m + d - s) AS lower_bound, round(m + d + s) AS upper_bound,
       round(d) AS avg_annual_delta, round(s) AS stddev_annual_delta
FROM (
    SELECT market_id, max(year_start) AS last_year, max(units_sold) AS m, max(ma3) AS top_ma3,
           avg(units_sold - previous) AS d, stddev_samp(units_sold - previous) AS s
    FROM sales_series WHERE year_start >= 2020 GROUP BY market_id
)
