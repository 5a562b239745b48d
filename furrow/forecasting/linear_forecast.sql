-- uses: trend_fits
SELECT market_id, cutoff + t AS year_start, n_train, b AS slope, r2, a + b * t AS forecast
FROM (SELECT *, unnest([3, 4]) AS t FROM trend_fits WHERE cutoff = 2022 AND model = 'linear')
