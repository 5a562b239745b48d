-- uses: sales_series
SELECT market_id, fiscal_year, year_start, units_sold, round(ma3) AS ma3_units,
       round(avg(units_sold) OVER (PARTITION BY market_id ORDER BY year_start ROWS 4 PRECEDING))
           AS ma5_units,
       units_sold - previous AS yoy_delta,
       round((yoy_delta / nullif(previous, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS yoy_pct
FROM sales_series
