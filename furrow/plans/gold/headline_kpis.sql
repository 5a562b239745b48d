-- uses: gold_market_summary, gold_monthly_demand, gold_top_exporters
WITH latest AS (
    SELECT * FROM gold_market_summary WHERE year = (SELECT max(year) FROM gold_market_summary)
), countries AS (
    SELECT *, (row_number() OVER (ORDER BY units_sold DESC, country))::INT AS place
    FROM latest WHERE data_type <> 'aggregate'
), peak AS (
    SELECT month_name, sum(avg_share_pct::TEXT::DECIMAL(38, 9))::DOUBLE / count(*) AS share
    FROM gold_monthly_demand
    WHERE month_name IS NOT NULL AND avg_share_pct IS NOT NULL
    GROUP BY month_name ORDER BY share DESC, month_name LIMIT 1
), exporter AS (
    SELECT * FROM gold_top_exporters
    WHERE summary_type = 'cumulative' AND export_rank = 1 ORDER BY reporter_name LIMIT 1
)
SELECT unnest(['world_units', 'world_yoy_pct', 'world_cagr_pct']) AS kpi, 1 AS position,
       year::TEXT AS label, unnest([units_sold::DOUBLE, yoy_growth_pct, cagr_5yr_pct]) AS value
FROM latest WHERE data_type = 'aggregate'
UNION ALL
SELECT unnest(['top_country_units', 'top_country_share_pct']), place, country,
       unnest([units_sold::DOUBLE, country_share_pct])
FROM countries WHERE place <= 5
UNION ALL
SELECT 'peak_month_share_pct', 1, month_name, share FROM peak
UNION ALL
SELECT unnest(['top_exporter_bn_usd', 'top_exporter_share_pct']), 1, reporter_name,
       unnest([total_fob_value_bn_usd, value_share_pct])
FROM exporter
