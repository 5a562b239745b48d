-- uses: silver_segment_sales
WITH bands AS (
    SELECT *, unnest(['<40HP', '40-100HP', '100+HP', '4WD']) AS hp_category,
           unnest([under_40hp_units, hp40_to_100_units, over_100hp_units, hp_4wd_units])::BIGINT
               AS units
    FROM silver_segment_sales
)
SELECT market_id, year, hp_category, units AS units_sold,
       round((units / nullif(total_units, 0) * 100)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS share_pct,
       total_units, dominant_segment, is_provisional,
       round(((units - previous) / nullif(previous, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS yoy_segment_growth_pct
FROM (
    SELECT *, lag(units) OVER (PARTITION BY market_id, hp_category ORDER BY year) AS previous
    FROM bands
)
