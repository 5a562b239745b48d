-- uses: gold_market_summary, gold_monthly_demand, gold_segment_trend, gold_price_vs_sales
-- uses: gold_top_exporters, gold_brand_share
WITH sizes (table_name, observed, minimum) AS (
    SELECT 'market_summary', count(*), 50 FROM gold_market_summary
    UNION ALL SELECT 'monthly_demand', count(*), 200 FROM gold_monthly_demand
    UNION ALL SELECT 'segment_trend', count(*), 40 FROM gold_segment_trend
    UNION ALL SELECT 'price_vs_sales', count(*), 20 FROM gold_price_vs_sales
    UNION ALL SELECT 'top_exporters', count(*), 10 FROM gold_top_exporters
    UNION ALL SELECT 'brand_share', count(*), 5 FROM gold_brand_share
), offenders (check_type, table_name, column_name, observed) AS (
    SELECT 'no_nulls', 'market_summary', unnest(['year', 'country', 'units_sold']),
           count(*) - unnest([count(year), count(country), count(units_sold)])
    FROM gold_market_summary
    UNION ALL
    SELECT 'no_nulls', 'monthly_demand',
           unnest(['fiscal_year', 'fiscal_month', 'estimated_monthly_units']),
           count(*)
               - unnest([count(fiscal_year), count(fiscal_month), count(estimated_monthly_units)])
    FROM gold_monthly_demand
    UNION ALL
    SELECT 'no_nulls', 'segment_trend', unnest(['year', 'hp_category', 'units_sold']),
           count(*) - unnest([count(year), count(hp_category), count(units_sold)])
    FROM gold_segment_trend
    UNION ALL
    SELECT 'no_nulls', 'price_vs_sales', 'year', count(*) - count(year) FROM gold_price_vs_sales
    UNION ALL
    SELECT 'no_nulls', 'top_exporters',
           unnest(['reporter_name', 'export_rank', 'total_fob_value_usd']),
           count(*) - unnest([count(reporter_name), count(export_rank), count(total_fob_value_usd)])
    FROM gold_top_exporters
    UNION ALL
    SELECT 'no_nulls', 'brand_share', unnest(['brand', 'market_share_rank']),
           count(*) - unnest([count(brand), count(market_share_rank)])
    FROM gold_brand_share
    UNION ALL
    SELECT 'range', 'market_summary', 'country_share_pct', count(*)
    FROM gold_market_summary WHERE country_share_pct NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'range', 'brand_share', 'market_share_2023_pct_norm', count(*)
    FROM gold_brand_share WHERE market_share_2023_pct_norm NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'positive', 'monthly_demand', 'estimated_monthly_units', count(*)
    FROM gold_monthly_demand WHERE estimated_monthly_units <= 0
), warnings AS (
    SELECT 'subtotals', 'market_summary', 'units_sold', count(*) AS observed
    FROM (
        SELECT sum(units_sold) FILTER (data_type = 'aggregate') AS total,
               sum(units_sold) FILTER (data_type <> 'aggregate') AS detail
        FROM gold_market_summary GROUP BY year
    )
    WHERE abs(total - detail) > 100
    UNION ALL
    SELECT 'totals_match', 'top_exporters', 'total_fob_value_usd',
           if(abs(total - detail) < abs(total) / 100, 0, 1)
    FROM (
        SELECT sum(total_fob_value_usd) FILTER (summary_type = 'cumulative') AS total,
               sum(total_fob_value_usd) FILTER (summary_type = 'annual') AS detail
        FROM gold_top_exporters
    )
)
SELECT *, if(observed = 0, 'PASS', 'FAIL') AS status FROM offenders
UNION ALL
SELECT *, if(observed = 0, 'PASS', 'WARN') FROM warnings
UNION ALL
SELECT 'row_count', table_name, '*', observed, if(observed >= minimum, 'PASS', 'FAIL') FROM sizes
