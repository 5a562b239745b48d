-- uses: silver_annual_indices, silver_unified_sales
WITH sales AS (
    SELECT year, (sum(units_sold) FILTER (country = 'Avrenia'))::BIGINT AS home,
           (sum(units_sold) FILTER (country = 'Belmora'))::BIGINT AS peer
    FROM silver_unified_sales
    WHERE hp_category = 'all' AND units_sold > 0
    GROUP BY year
)
SELECT zone_id, year, home AS home_units, peer AS peer_units,
       avg_farm_equip_ppi, avg_corn_ppi, avg_wheat_ppi, net_farm_income_bn_usd,
       avg_farm_equip_ppi_yoy_pct AS farm_equip_ppi_yoy_pct,
       net_farm_income_bn_usd_yoy_pct AS farm_income_yoy_pct,
       round(((home - home_before) / home_before * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS home_units_yoy_pct,
       round(((peer - peer_before) / peer_before * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS peer_units_yoy_pct,
       CASE WHEN avg_farm_equip_ppi_yoy_pct > 5 THEN 'High PPI Growth'
            WHEN avg_farm_equip_ppi_yoy_pct < -2 THEN 'PPI Decline'
            ELSE 'Normal' END AS ppi_band,
       net_farm_income_bn_usd >= median_income AS high_farm_income_flag
FROM (
    SELECT *, lag(home) OVER years AS home_before, lag(peer) OVER years AS peer_before,
           quantile_disc(net_farm_income_bn_usd, 0.5) OVER (PARTITION BY zone_id) AS median_income
    FROM silver_annual_indices LEFT JOIN sales USING (year)
    WINDOW years AS (PARTITION BY zone_id ORDER BY year)
)
