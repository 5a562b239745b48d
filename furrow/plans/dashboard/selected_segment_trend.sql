-- uses: gold_segment_trend
SELECT market_id, year, hp_category, units_sold, units_sold / 1000 AS units_thousands,
       (sum(units_sold) OVER (PARTITION BY market_id, year))::BIGINT AS stack_units
FROM gold_segment_trend
WHERE hp_category IN ('40-100HP', '100+HP') AND year >= 2010
