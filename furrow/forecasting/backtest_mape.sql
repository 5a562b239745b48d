-- uses: sales_series, trend_fits
WITH flat AS (
    SELECT market_id, count(*)::INT AS n_train, max(year_start) AS last_year,
           arg_max(units_sold, year_start) AS last_units, unnest([2021, 2022]) AS year
    FROM sales_series WHERE year_start <= 2020 GROUP BY market_id
), forecasts AS (
    SELECT market_id, model, n_train, cutoff + t AS year_start, a + t * (b + t * c) AS forecast
    FROM (SELECT *, unnest([1, 2]) AS t FROM trend_fits WHERE cutoff = 2020)
    UNION ALL
    SELECT market_id, 'flat_growth', n_train, year, last_units * pow(1.02, year - last_year)
    FROM flat
)
SELECT market_id, model, n_train, count(miss)::INT AS n_test,
       if(avg(miss) < 0.000001, 0, avg(miss)) AS mape
FROM (
    SELECT *, abs(units_sold - forecast) / abs(nullif(units_sold, 0)) * 100 AS miss
    FROM forecasts LEFT JOIN sales_series USING (market_id, year_start)
)
GROUP BY market_id, model, n_train
