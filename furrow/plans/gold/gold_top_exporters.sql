-- uses: named_trade_lines
WITH totals AS (
    SELECT CASE grouping(year) WHEN 0 THEN 'annual' ELSE 'cumulative' END AS summary_type,
           year, reporter_name, reporter_iso2, sum(fob_value_usd::TEXT::DECIMAL(38, 9)) AS worth,
           sum(quantity_units)::BIGINT AS quantity, round(avg(usd_per_unit)) AS unit_value
    FROM named_trade_lines
    WHERE flow_code = 'X' AND reporter_name IS NOT NULL AND reporter_iso2 NOT IN ('WLD', 'EU')
    GROUP BY reporter_name, reporter_iso2, ROLLUP (year)
), ranked AS (
    SELECT *, (rank() OVER (league ORDER BY worth DESC NULLS LAST))::INT AS export_rank,
           sum(worth) OVER league AS total
    FROM totals
    WINDOW league AS (PARTITION BY summary_type, year)
)
SELECT summary_type, year, reporter_name, reporter_iso2, worth::TEXT::DOUBLE AS total_fob_value_usd,
       round(worth, -6)::DOUBLE / 1e9 AS total_fob_value_bn_usd,
       quantity AS total_quantity_units, unit_value AS avg_usd_per_unit, export_rank,
       round((worth * 100 / nullif(total, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS value_share_pct,
       reporter_iso2 IN (
           SELECT reporter_iso2 FROM ranked WHERE summary_type = 'cumulative' AND export_rank <= 10
       ) AS is_top10
FROM ranked
