-- uses: silver_segment_sales
SELECT market_id, dominant_segment, count(*) AS years_as_dominant
FROM silver_segment_sales
GROUP BY ALL
