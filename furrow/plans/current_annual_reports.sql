-- The annual report that stands for each market and year.
SELECT * FROM annual_sales
WHERE year_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, year_start ORDER BY report_id DESC) = 1
