-- uses: named_trade_lines, listed_countries
SELECT reporter_m49, reporter_iso2, reporter_name,
       coalesce(reporter_m49 IN (SELECT m49_code FROM listed_countries), false) AS is_ranked,
       round(sum(fob_value_usd::TEXT::DECIMAL(38, 9)), -7)::DOUBLE / 1e9 AS total_fob_bn_usd,
       sum(quantity_units)::BIGINT AS total_units
FROM named_trade_lines
WHERE flow_code = 'X'
GROUP BY reporter_m49, reporter_iso2, reporter_name
