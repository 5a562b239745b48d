-- uses: clean_monthly_sales
SELECT year, hp_category, country, units AS units_sold,
       CASE hp_category WHEN 'sub40HP' THEN '< 40 HP'
                        WHEN 'mid40to100HP' THEN '40–100 HP'
                        WHEN 'plus100HP' THEN '100+ HP'
                        ELSE hp_category END AS segment_label,
       (sum(units) OVER (PARTITION BY year))::BIGINT AS year_total,
       round((units / nullif(year_total, 0) * 100)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS pct_of_year
FROM (
    SELECT year, hp_category, country, sum(units_sold)::BIGINT AS units
    FROM clean_monthly_sales GROUP BY ALL
)
