-- uses: silver_annual_sales, silver_month_profile
SELECT market_id, fiscal_year, year_start, year_end, calendar_year, month AS fiscal_month,
       calendar_month, month_name,
       CASE WHEN shown BETWEEN 1000 AND 9999
            THEN strftime(make_date(2000, calendar_month, 1), '%b ') || shown END AS month_label,
       total_units_sold, avg_share_pct,
       round(total_units_sold * avg_share_pct / 100)::BIGINT AS estimated_monthly_units,
       season_label, season_group, yoy_growth_pct, rolling_avg_3yr, is_provisional
FROM (
    SELECT *, calendar_year::BIGINT - (calendar_month >= 4)::INT AS shown
    FROM silver_annual_sales JOIN silver_month_profile USING (market_id)
)
