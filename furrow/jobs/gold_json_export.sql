-- uses: gold_market_summary, gold_monthly_demand, gold_segment_trend, gold_price_vs_sales
-- uses: gold_top_exporters, gold_brand_share
SELECT table_name, column_name, row_count, non_null_count
FROM (
    SELECT 'gold_market_summary' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_market_summary
    UNION ALL BY NAME
    SELECT 'gold_monthly_demand' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_monthly_demand
    UNION ALL BY NAME
    SELECT 'gold_segment_trend' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_segment_trend
    UNION ALL BY NAME
    SELECT 'gold_price_vs_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_price_vs_sales
    UNION ALL BY NAME
    SELECT 'gold_top_exporters' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_top_exporters
    UNION ALL BY NAME
    SELECT 'gold_brand_share' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_brand_share
)
UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
