WITH totals AS (
    SELECT market_id, year::BIGINT - (month < 4)::INT AS fiscal_year, month,
           sum(units_sold) AS units
    FROM monthly_sales
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
), shares AS (
    SELECT *, units / sum(units) OVER whole_year * 100 AS share
    FROM totals
    WINDOW whole_year AS (PARTITION BY market_id, fiscal_year)
    QUALIFY count(units) OVER whole_year = 12 AND sum(units) OVER whole_year > 0
)
SELECT *,
       row_number() OVER (PARTITION BY market_id ORDER BY avg_share_pct DESC, fiscal_month) = 1
           AS is_peak
FROM (
    SELECT market_id, (month + 8) % 12 + 1 AS fiscal_month, month AS calendar_month,
           round(avg(share)::DECIMAL(38, 10), 2)::DOUBLE AS avg_share_pct, count(*) AS years_of_data
    FROM shares GROUP BY market_id, month
)
