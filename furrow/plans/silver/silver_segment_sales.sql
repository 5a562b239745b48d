WITH reports AS (
    SELECT *, under_40hp_units::BIGINT AS a, hp40_to_100_units AS b, over_100hp_units AS c,
           coalesce(total_2wd_4wd, a + b + c) AS total
    FROM segment_sales
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id, year ORDER BY report_id DESC) = 1
)
SELECT market_id, year, under_40hp_units, hp40_to_100_units, over_100hp_units, hp_4wd_units,
       total AS total_units,
       round((a / nullif(total, 0) * 100)::TEXT::DECIMAL(38, 18), 1)::DOUBLE
           AS under_40hp_share_pct,
       round((b / nullif(total, 0) * 100)::TEXT::DECIMAL(38, 18), 1)::DOUBLE
           AS hp40_to_100_share_pct,
       round((c / nullif(total, 0) * 100)::TEXT::DECIMAL(38, 18), 1)::DOUBLE
           AS over_100hp_share_pct,
       round(((total - previous) / nullif(previous, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS yoy_growth_pct,
       CASE WHEN a >= b AND a >= c THEN '<40HP' WHEN b >= c THEN '40-100HP' ELSE '100+HP' END
           AS dominant_segment,
       regexp_matches(source, 'Provisional|YTD') AS is_provisional, source
FROM (SELECT *, lag(total) OVER (PARTITION BY market_id ORDER BY year) AS previous FROM reports)
