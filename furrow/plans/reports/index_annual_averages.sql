-- uses: yearly_index_means
SELECT zone_id, series_id, year, round(mean::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS avg_value,
       observations
FROM yearly_index_means
WHERE year >= 2000
