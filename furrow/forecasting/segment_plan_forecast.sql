-- uses: sales_series
WITH totals AS (
    SELECT market_id, max(year_start) AS last_year, unnest([1, 2]) AS step,
           arg_max(units_sold, year_start)::DOUBLE * 1.02 AS first_total
    FROM sales_series GROUP BY market_id
)
SELECT *, trunc(total_forecast * share)::BIGINT AS units
FROM (
    SELECT market_id, step,
           unnest(['Below 30 HP', '30-40 HP', '41-50 HP', '51-60 HP', 'Above 60 HP']) AS segment,
           last_year + step AS year_start,
           if(step = 1, first_total, first_total * 1.02) AS total_forecast,
           unnest(if(step = 1, [0.050, 0.443, 0.298, 0.124, 0.085],
                               [0.049, 0.440, 0.300, 0.125, 0.086]))::DOUBLE AS share
    FROM totals
)
