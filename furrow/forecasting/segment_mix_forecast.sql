-- Shares are held in thousandths of a percent, so that every half is exact.
-- uses: gold_segment_trend
WITH shares AS (
    SELECT market_id, hp_category AS segment, if(year >= 2022, 2, 1) AS weight,
           round(units_sold * 100000 / nullif(sum(units_sold) OVER whole_year, 0)) AS share
    FROM gold_segment_trend
    WHERE hp_category <> '4WD'
    WINDOW whole_year AS (PARTITION BY market_id, year)
)
SELECT market_id, segment, weighted / 1000 AS forecast_share_pct, plain / 1000 AS avg_share_pct,
       round(940000 * weighted / 100000)::BIGINT AS step1_units,
       round(960000 * weighted / 100000)::BIGINT AS step2_units
FROM (
    SELECT market_id, segment, round(avg(share)) AS plain,
           round(sum(share * weight) / sum(weight) FILTER (share IS NOT NULL)) AS weighted
    FROM shares GROUP BY ALL
)
