-- uses: gold_segment_trend
WITH latest AS (
    SELECT market_id, year, hp_category, units_sold, share_pct AS share,
           sum(share_pct::DECIMAL(38, 1)) OVER (PARTITION BY market_id, year) AS total
    FROM gold_segment_trend
    WHERE hp_category <> '4WD'
    QUALIFY year = max(year) OVER (PARTITION BY market_id)
)
SELECT market_id, zone_id, state, avg_farm_ha, year, hp_category, units_sold, share AS share_pct,
       round((share / nullif(total::DOUBLE, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS selected_share_pct
FROM latest LEFT JOIN markets USING (market_id)
