-- The exact mean of every series per zone and calendar year.
SELECT zone_id, series_id, year(observation_date)::INT AS year,
       avg(value::TEXT::DECIMAL(38, 9)) AS mean, count(value) AS observations
FROM index_series
WHERE observation_date IS NOT NULL
GROUP BY ALL
