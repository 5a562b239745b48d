-- uses: estimate_monthly_sales
SELECT market_id, month_num, month_name, season, round(avg(pct_share), 2) AS avg_pct_share,
       round((avg(estimated_units) / 1000)::TEXT::DECIMAL(38, 18), 1)::DOUBLE
           AS avg_units_thousands,
       count(calendar_year) AS years_of_data,
       round((sum(estimated_units) FILTER (calendar_year = 2023) / 1000)
           ::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS focus_units_thousands
FROM estimate_monthly_sales
GROUP BY market_id, month_num, month_name, season
