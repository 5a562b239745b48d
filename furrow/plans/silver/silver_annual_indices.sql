-- uses: yearly_index_means
WITH axis AS (
    SELECT zone_id, unnest(range(2000, 2026))::INT AS year
    FROM (SELECT DISTINCT zone_id FROM index_series)
), wide AS (
    SELECT zone_id, year,
           max(v) FILTER (series_id = 'equip_ppi') AS equip,
           max(v) FILTER (series_id = 'equip_ppi_detail') AS detail,
           max(v) FILTER (series_id = 'corn_ppi') AS corn,
           max(v) FILTER (series_id = 'wheat_ppi') AS wheat,
           max(v) FILTER (series_id = 'farm_income') AS income
    FROM axis
    LEFT JOIN (
        SELECT *, round(mean::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS v FROM yearly_index_means
    ) USING (zone_id, year)
    GROUP BY ALL
), growth AS (
    SELECT *, [equip, corn, wheat, income] AS now,
           lag([equip, corn, wheat, income]) OVER (PARTITION BY zone_id ORDER BY year) AS base
    FROM wide
)
SELECT zone_id, year, equip AS avg_farm_equip_ppi, detail AS avg_farm_equip_ppi_detail,
       corn AS avg_corn_ppi, wheat AS avg_wheat_ppi, income AS net_farm_income_bn_usd,
       pct[1] AS avg_farm_equip_ppi_yoy_pct, pct[2] AS avg_corn_ppi_yoy_pct,
       pct[3] AS avg_wheat_ppi_yoy_pct, pct[4] AS net_farm_income_bn_usd_yoy_pct
FROM (
    SELECT *,
           [round(((now[i] - base[i]) / nullif(base[i], 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
            FOR i IN [1, 2, 3, 4]] AS pct
    FROM growth
)
