-- uses: silver_annual_sales, silver_month_profile, silver_brands, silver_segment_sales
-- uses: silver_production, named_trade_lines, silver_annual_indices, silver_land_use
-- uses: silver_unified_sales
WITH sizes (table_name, observed, minimum) AS (
    SELECT 'annual_sales', count(*), 20 FROM silver_annual_sales
    UNION ALL SELECT 'month_profile', count(*), 12 FROM silver_month_profile
    UNION ALL SELECT 'brands', count(*), 5 FROM silver_brands
    UNION ALL SELECT 'segment_sales', count(*), 10 FROM silver_segment_sales
    UNION ALL SELECT 'production', count(*), 15 FROM silver_production
    UNION ALL SELECT 'trade_flows', count(*), 100 FROM named_trade_lines
    UNION ALL SELECT 'annual_indices', count(*), 20 FROM silver_annual_indices
    UNION ALL SELECT 'land_use', count(*), 50 FROM silver_land_use
    UNION ALL SELECT 'unified_sales', count(*), 50 FROM silver_unified_sales
), offenders (check_type, table_name, column_name, observed) AS (
    SELECT 'no_nulls', 'annual_sales', unnest(['calendar_year', 'total_units_sold']),
           count(*) - unnest([count(calendar_year), count(total_units_sold)])
    FROM silver_annual_sales
    UNION ALL
    SELECT 'no_nulls', 'segment_sales', unnest(['year', 'total_units']),
           count(*) - unnest([count(year), count(total_units)])
    FROM silver_segment_sales
    UNION ALL
    SELECT 'no_nulls', 'unified_sales', unnest(['year', 'country', 'units_sold']),
           count(*) - unnest([count(year), count(country), count(units_sold)])
    FROM silver_unified_sales
    UNION ALL
    SELECT 'no_nulls', 'annual_indices', unnest(['year', 'avg_farm_equip_ppi']),
           count(*) - unnest([count(year), count(avg_farm_equip_ppi)])
    FROM silver_annual_indices
    UNION ALL
    SELECT 'positive', 'unified_sales', 'units_sold', count(*)
    FROM silver_unified_sales WHERE units_sold <= 0
    UNION ALL
    SELECT 'range', 'segment_sales', 'under_40hp_share_pct', count(*)
    FROM silver_segment_sales WHERE under_40hp_share_pct NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'sums_to_100', 'month_profile', 'avg_share_pct', count(*)
    FROM (
        SELECT sum(avg_share_pct::TEXT::DECIMAL(38, 9)) AS total
        FROM silver_month_profile GROUP BY market_id
    )
    WHERE total IS NULL OR abs(total - 100) >= 0.5
    UNION ALL
    SELECT 'sums_to_100', 'brands', 'market_share_2023_pct', count(*)
    FROM (
        SELECT sum(market_share_2023_pct::TEXT::DECIMAL(38, 9)) AS total
        FROM silver_brands GROUP BY market_id
    )
    WHERE total IS NULL OR abs(total - 100) >= 1
)
SELECT *, if(observed = 0, 'PASS', 'FAIL') AS status FROM offenders
UNION ALL
SELECT 'row_count', table_name, '*', observed, if(observed >= minimum, 'PASS', 'FAIL') FROM sizes
