-- uses: sales_series, trend_fits, backtest_mape
WITH forecasts AS (
    SELECT market_id, model, cutoff + t AS year_start, a + t * (b + t * c) AS base,
           coalesce(lag(base) OVER (PARTITION BY market_id, model ORDER BY t), last_units) AS p
    FROM (SELECT *, unnest([3, 4]) AS t FROM trend_fits WHERE cutoff = 2022)
    JOIN (
        SELECT market_id, arg_max(units_sold, year_start) AS last_units
        FROM sales_series GROUP BY market_id
    ) USING (market_id)
)
SELECT market_id, model, year_start, year_start || '-' || (year_start + 1) % 100 AS fiscal_year,
       base, base * 0.94 AS bear, base * 1.06 AS bull, mape,
       if(coalesce(mape, 0) = 0, 8, greatest(mape, 4)) AS band_pct,
       base * (1 - band_pct / 100) AS lower_bound, base * (1 + band_pct / 100) AS upper_bound,
       round(((base - p) / nullif(p, 0) * 100)::DECIMAL(38, 10), 1)::DOUBLE AS growth_pct
FROM forecasts LEFT JOIN backtest_mape USING (market_id, model)
