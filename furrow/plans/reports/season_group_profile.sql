-- uses: gold_monthly_demand
SELECT market_id, season_group, round(avg(estimated_monthly_units)) AS avg_monthly_units,
       round(avg(avg_share_pct::TEXT::DECIMAL(38, 9))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS avg_share_pct,
       count(DISTINCT year_start) AS years_of_data
FROM gold_monthly_demand
GROUP BY market_id, season_group
