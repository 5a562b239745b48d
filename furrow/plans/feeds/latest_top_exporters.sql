-- uses: clean_trade
SELECT (row_number() OVER league)::INT AS export_rank, *
FROM (
    SELECT exporter_country, exporter_code,
           round(sum(trade_value_usd::TEXT::DECIMAL(38, 9)), -6)::DOUBLE / 1e9
               AS export_value_usd_bn,
           sum(quantity_units) AS total_units, year AS data_year
    FROM clean_trade
    WHERE flow_type = 'X' AND year = (SELECT max(year) FROM clean_trade)
    GROUP BY ALL
)
WINDOW league AS (
    ORDER BY export_value_usd_bn DESC, exporter_country NULLS LAST, exporter_code NULLS LAST
)
QUALIFY export_rank <= 15
