-- uses: yearly_index_means
WITH years AS (
    SELECT zone_id, year, year BETWEEN 2010 AND 2024 AS shown,
           max(mean) FILTER (series_id = 'arable_land_mha') AS land,
           max(mean) FILTER (series_id = 'vehicle_density') AS density
    FROM (SELECT DISTINCT zone_id FROM index_series) LEFT JOIN yearly_index_means USING (zone_id)
    GROUP BY ALL
)
SELECT zone_id, n, CASE WHEN isfinite(r) THEN round(r::TEXT::DECIMAL(38, 18), 3)::DOUBLE END
           AS pearson_r
FROM (
    SELECT zone_id, count(land + density) FILTER (shown) AS n,
           corr(land, density) FILTER (shown) AS r
    FROM years GROUP BY zone_id
)
