-- uses: market_growth, gold_monthly_demand
WITH volumes AS (
    SELECT country, year, count(*) AS market_rows, sum(units_sold)::BIGINT AS total_units_sold
    FROM market_growth GROUP BY ALL
), months AS (
    SELECT 'Avrenia' AS country, calendar_year AS year, count(*) AS month_rows,
           sum(estimated_monthly_units)::BIGINT AS estimated_units,
           sum(avg_share_pct::TEXT::DECIMAL(38, 9))::DOUBLE / count(avg_share_pct)
               AS avg_monthly_share
    FROM gold_monthly_demand d
    WHERE EXISTS (
        SELECT 1 FROM market_growth g
        WHERE g.market_id = d.market_id AND g.year = d.calendar_year AND g.country = 'Avrenia'
    )
    GROUP BY ALL
)
SELECT country, year, market_rows, total_units_sold, coalesce(month_rows, 0) AS month_rows,
       estimated_units, avg_monthly_share
FROM volumes LEFT JOIN months USING (country, year)
