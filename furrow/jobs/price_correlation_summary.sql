-- uses: january_price_vs_sales
SELECT zone_id, 'pearson_corr_ppi_vs_units' AS metric, n,
       CASE WHEN isfinite(r) THEN round(r::TEXT::DECIMAL(38, 18), 4)::DOUBLE END AS value
FROM (
    SELECT zone_id, count(total_units) AS n, corr(ppi_value, total_units) AS r
    FROM january_price_vs_sales GROUP BY zone_id
)
