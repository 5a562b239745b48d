-- uses: trend_fits
SELECT market_id, cutoff + t AS year_start, n_train, r2, a + t * (b + t * c) AS forecast
FROM (SELECT *, unnest([4, 5]) AS t FROM trend_fits WHERE cutoff = 2021 AND model = 'quadratic')
