-- uses: bronze_land_use
SELECT zone_id, country_name, area_code_m49 AS m49_code, year, value AS arable_land_1000_ha,
       round((value / 1000)::TEXT::DECIMAL(38, 18), 3)::DOUBLE AS arable_land_mha, unit, flag
FROM (
    SELECT *, CASE area WHEN 'Federal Republic of Avrenia' THEN 'Avrenia'
                        WHEN 'Belmoran Federation' THEN 'Belmora'
                        ELSE area END AS country_name
    FROM bronze_land_use
)
WHERE lower(element) = 'area' AND year >= 1990 AND value IS NOT NULL
  AND country_name IN (SELECT country_name FROM country_codes)
