-- uses: sales_series
WITH history AS (
    SELECT market_id, first(year_start ORDER BY units_sold DESC, year_start) AS peak_year,
           max(units_sold) AS peak_units, min(year_start) AS first_year,
           max(year_start) AS last_year, arg_min(units_sold, year_start) AS opening,
           arg_max(units_sold, year_start) AS closing
    FROM sales_series GROUP BY market_id
), leaders AS (
    SELECT market_id, first(brand ORDER BY market_share_2023_pct DESC, brand) AS leading_brand,
           max(market_share_2023_pct) AS leading_share_pct
    FROM brand_shares
    WHERE brand <> 'Others' AND market_share_2023_pct IS NOT NULL
    GROUP BY market_id
)
SELECT market_id, peak_year, peak_units, first_year, last_year,
       CASE WHEN opening > 0 AND closing >= 0 AND last_year > first_year
            THEN round(((pow(closing / opening, 1 / (last_year - first_year)) - 1) * 100)
                ::TEXT::DECIMAL(38, 18), 1)::DOUBLE END AS cagr_pct,
       leading_brand, leading_share_pct
FROM history LEFT JOIN leaders USING (market_id)
