-- uses: gold_price_vs_sales
WITH pairs AS (
    SELECT zone_id, home_units IS NOT NULL AND avg_farm_equip_ppi IS NOT NULL AS counts,
           unnest(['home_units', 'home_units', 'home_units', 'home_units',
                   'peer_units', 'peer_units']) AS sales_column,
           unnest(['avg_farm_equip_ppi', 'net_farm_income_bn_usd', 'avg_corn_ppi', 'avg_wheat_ppi',
                   'avg_farm_equip_ppi', 'net_farm_income_bn_usd']) AS driver_column,
           unnest([home_units, home_units, home_units, home_units, peer_units, peer_units]) AS x,
           unnest([avg_farm_equip_ppi, net_farm_income_bn_usd, avg_corn_ppi, avg_wheat_ppi,
                   avg_farm_equip_ppi, net_farm_income_bn_usd]) AS y
    FROM gold_price_vs_sales
)
SELECT zone_id, sales_column, driver_column, n,
       CASE WHEN isfinite(r) THEN round(r::TEXT::DECIMAL(38, 18), 4)::DOUBLE END AS pearson_r
FROM (
    SELECT zone_id, sales_column, driver_column,
           count(x + y) FILTER (counts) AS n, corr(x, y) FILTER (counts) AS r
    FROM pairs GROUP BY ALL
)
