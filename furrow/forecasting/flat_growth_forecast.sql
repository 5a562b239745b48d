-- uses: sales_series
SELECT market_id, step, last_year + step AS year_start,
       printf('%d-%02d', year_start, (year_start + 1) % 100) AS fiscal_year,
       base_units, base_units * pow(1.02, step) AS forecast
FROM (
    SELECT market_id, max(year_start) AS last_year, arg_max(units_sold, year_start) AS base_units,
           unnest([1, 2, 3, 4, 5]) AS step
    FROM sales_series WHERE year_start <= 2022 GROUP BY market_id
)
