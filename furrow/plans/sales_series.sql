-- Each market's yearly sales after revisions, with the value before and a three-year mean.
-- uses: current_annual_reports
SELECT market_id, fiscal_year, year_start, total_units_sold AS units_sold,
       lag(total_units_sold) OVER years AS previous,
       avg(total_units_sold) OVER (years ROWS 2 PRECEDING) AS ma3
FROM current_annual_reports
WHERE total_units_sold IS NOT NULL
WINDOW years AS (PARTITION BY market_id ORDER BY year_start)
