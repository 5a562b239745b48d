-- uses: gold_segment_trend
WITH latest AS (
    SELECT market_id, year, hp_category, units_sold, share_pct
    FROM gold_segment_trend
    WHERE hp_category IN ('40-100HP', '100+HP')
    QUALIFY year = max(year) OVER (PARTITION BY market_id)
)
SELECT * EXCLUDE (total),
       round((share_pct / nullif(total::DOUBLE, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS selected_share_pct
FROM (SELECT *, sum(share_pct::DECIMAL(38, 1)) OVER (PARTITION BY market_id) AS total FROM latest)
