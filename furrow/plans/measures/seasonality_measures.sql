-- uses: seasonality_vs_year
SELECT ['month', 'season'][grouping(month_num) + 1] AS level, season, month_num,
       month_num || '_' || season AS pk,
       sum(avg_pct_share::DECIMAL(38, 2))::DOUBLE / count(avg_pct_share) AS avg_monthly_share,
       sum(avg_units_thousands::DECIMAL(38, 1))::DOUBLE / count(avg_units_thousands)
           AS avg_units_thousands,
       sum(focus_units_thousands::DECIMAL(38, 1))::DOUBLE AS focus_units_thousands
FROM seasonality_vs_year
GROUP BY season, ROLLUP (month_num)
