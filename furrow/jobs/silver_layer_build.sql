-- uses: silver_annual_sales, silver_month_profile, silver_brands, silver_segment_sales
-- uses: silver_production, named_trade_lines, silver_annual_indices, silver_land_use
-- uses: silver_unified_sales
SELECT table_name, row_count,
       count(*)::INT + if(table_name = 'silver_trade_flows', 4, 2) AS column_count,
       sum(row_count - non_null_count)::BIGINT AS null_cells
FROM (
    SELECT 'silver_annual_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_annual_sales
    UNION ALL BY NAME
    SELECT 'silver_month_profile' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_month_profile
    UNION ALL BY NAME
    SELECT 'silver_brands' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_brands
    UNION ALL BY NAME
    SELECT 'silver_segment_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_segment_sales
    UNION ALL BY NAME
    SELECT 'silver_production' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_production
    UNION ALL BY NAME
    SELECT 'silver_trade_flows' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM named_trade_lines
    UNION ALL BY NAME
    SELECT 'silver_annual_indices' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_annual_indices
    UNION ALL BY NAME
    SELECT 'silver_land_use' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_land_use
    UNION ALL BY NAME
    SELECT 'silver_unified_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_unified_sales
)
UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
GROUP BY table_name, row_count
