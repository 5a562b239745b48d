-- uses: gold_segment_trend
SELECT * FROM gold_segment_trend QUALIFY year >= max(year) OVER () - 2
