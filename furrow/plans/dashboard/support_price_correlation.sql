-- uses: sales_series, yearly_index_means
SELECT market_id, zone_id, n,
       CASE WHEN isfinite(r) THEN round(r::TEXT::DECIMAL(38, 18), 3)::DOUBLE END AS pearson_r
FROM (
    SELECT market_id, m.zone_id, count(p.mean) AS n, corr(p.mean, units_sold) AS r
    FROM sales_series
    JOIN markets m USING (market_id)
    LEFT JOIN yearly_index_means p ON p.zone_id = m.zone_id AND p.year = year_start
        AND p.series_id = 'support_price' AND p.year >= 2015
    GROUP BY market_id, m.zone_id
)
