-- uses: named_trade_lines
SELECT year, reporter_m49 AS reporter_code, count(*) AS line_count, middle AS median_usd_per_unit,
       count(*) FILTER (usd_per_unit >= middle) AS lines_at_or_above
FROM (
    SELECT *, quantile_disc(usd_per_unit, 0.5) OVER (PARTITION BY year, reporter_m49) AS middle
    FROM named_trade_lines
    WHERE flow_code = 'X' AND usd_per_unit IS NOT NULL
)
GROUP BY year, reporter_m49, middle
