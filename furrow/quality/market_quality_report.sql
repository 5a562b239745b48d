-- uses: current_annual_reports
WITH checks AS (
    SELECT market_id, unnest(['annual_rows', 'annual_no_nulls', 'annual_positive']) AS check_name,
           unnest([years, missing, not_positive])::DOUBLE AS observed,
           unnest([years >= 20, missing = 0, not_positive = 0]) AS passed
    FROM (
        SELECT market_id, count(year_start) AS years,
               count(year_start) - count(total_units_sold) AS missing,
               count(*) FILTER (total_units_sold <= 0) AS not_positive
        FROM (SELECT DISTINCT market_id FROM annual_sales)
        LEFT JOIN current_annual_reports USING (market_id)
        GROUP BY market_id
    )
    UNION ALL
    SELECT market_id, unnest(['profile_rows', 'profile_sum']), unnest([n, total::DOUBLE]),
           unnest([n >= 12, coalesce(abs(total - 100) < 0.5, false)])
    FROM (
        SELECT market_id, count(*) AS n, sum(avg_share_pct::TEXT::DECIMAL(38, 9)) AS total
        FROM month_profile GROUP BY market_id
    )
    UNION ALL
    SELECT market_id, unnest(['brand_rows', 'brand_sum']), unnest([n, total::DOUBLE]),
           unnest([n >= 5, coalesce(abs(total - 100) < 1, false)])
    FROM (
        SELECT market_id, count(*) AS n, sum(market_share_2023_pct::TEXT::DECIMAL(38, 9)) AS total
        FROM brand_shares GROUP BY market_id
    )
)
SELECT market_id, check_name, observed, if(passed, 'PASS', 'FAIL') AS status,
       bool_and(passed) OVER (PARTITION BY market_id) AS market_passed
FROM checks
