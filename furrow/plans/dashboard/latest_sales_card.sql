-- uses: sales_series
WITH latest AS (
    SELECT market_id, year_start, units_sold,
           lag(units_sold) OVER (PARTITION BY market_id ORDER BY year_start) AS base,
           CASE WHEN base IS NULL THEN 0 ELSE (units_sold - base) / nullif(base, 0) * 100 END
               AS change_pct
    FROM sales_series
    WHERE year_start BETWEEN 2010 AND 2024
    QUALIFY year_start = max(year_start) OVER (PARTITION BY market_id)
)
SELECT market_id, year_start, units_sold, change_pct,
       if(units_sold < 0, '-', '')
           || round(abs(units_sold / 100000)::TEXT::DECIMAL(38, 18), 2) || 'L' AS units_text,
       if(change_pct < 0, '-', '+')
           || round(abs(change_pct)::TEXT::DECIMAL(38, 18), 1) || '%' AS change_text
FROM latest
