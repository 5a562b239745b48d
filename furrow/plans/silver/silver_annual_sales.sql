-- uses: current_annual_reports
SELECT market_id, fiscal_year, year_start, year_end, year_end AS calendar_year, total_units_sold,
       round(((total_units_sold - previous) / nullif(previous, 0) * 100)
           ::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS yoy_growth_pct,
       round(centred) AS rolling_avg_3yr,
       regexp_matches(source, '[Pp]rovisional') AS is_provisional, source
FROM (
    SELECT *, lag(total_units_sold) OVER years AS previous,
           avg(total_units_sold) OVER (years ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS centred
    FROM current_annual_reports
    WINDOW years AS (PARTITION BY market_id ORDER BY year_start)
)
