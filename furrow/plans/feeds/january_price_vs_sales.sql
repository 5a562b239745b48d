-- uses: clean_price_index
WITH prices AS (
    SELECT * FROM clean_price_index
    WHERE month = 1 AND series_id = 'equip_ppi'
    QUALIFY row_number() OVER (PARTITION BY zone_id, year ORDER BY file_id DESC, index_val DESC) = 1
), sales AS (
    SELECT zone_id, year, sum(units_sold)::BIGINT AS total_units
    FROM monthly_sales JOIN markets USING (market_id) GROUP BY ALL
)
SELECT zone_id, year, round(index_val::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS ppi_value, total_units,
       round((total_units / 1000)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS units_thousands
FROM prices JOIN sales USING (zone_id, year)
