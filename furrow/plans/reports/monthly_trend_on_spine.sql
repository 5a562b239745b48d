WITH totals AS (
    SELECT market_id, make_date(year, month, 1) AS month_date, sum(units_sold)::BIGINT AS units
    FROM monthly_sales
    WHERE year BETWEEN 2000 AND 2025 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), axis AS (
    SELECT market_id,
           unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE
               AS month_date
    FROM totals GROUP BY market_id
)
SELECT market_id, month_date, units AS units_sold,
       round(((units - base) / nullif(base, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS yoy_pct,
       round(mean) AS ma3_units
FROM (
    SELECT *, lag(units, 12) OVER months AS base, avg(units) OVER (months ROWS 2 PRECEDING) AS mean
    FROM axis LEFT JOIN totals USING (market_id, month_date)
    WINDOW months AS (PARTITION BY market_id ORDER BY month_date)
)
