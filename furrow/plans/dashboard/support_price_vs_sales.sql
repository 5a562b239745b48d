-- uses: sales_series, yearly_index_means
WITH prices AS (
    SELECT * FROM yearly_index_means WHERE series_id = 'support_price' AND mean IS NOT NULL
)
SELECT market_id, m.zone_id, year_start, units_sold, p.mean AS support_price,
       round(((p.mean - b.mean) / nullif(b.mean, 0) * 100)::TEXT::DECIMAL(38, 18), 1)::DOUBLE
           AS price_hike_pct
FROM sales_series
JOIN markets m USING (market_id)
JOIN prices p ON p.zone_id = m.zone_id AND p.year = year_start
LEFT JOIN prices b ON b.zone_id = m.zone_id AND b.year = year_start - 1
WHERE year_start >= 2015
