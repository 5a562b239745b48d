-- uses: segment_share_by_year
SELECT ['segment_year', 'segment', 'year'][grouping(segment_label, year) + 1] AS level,
       segment_label, year, sum(units_sold)::BIGINT AS total_units,
       sum(units_sold) / count(units_sold) AS avg_annual_units,
       sum(pct_of_year::DECIMAL(38, 1))::DOUBLE / count(pct_of_year) AS avg_segment_share
FROM segment_share_by_year
GROUP BY GROUPING SETS ((segment_label), (year), (segment_label, year))
