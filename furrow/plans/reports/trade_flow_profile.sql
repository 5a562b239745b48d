SELECT year, reporter_code, flow_code, count(*) AS trade_records,
       round(sum(fob_value_usd::TEXT::DECIMAL(38, 9)), -5)::DOUBLE / 1e6 AS total_fob_value_usd_m,
       sum(qty)::BIGINT AS total_qty
FROM trade_flows
GROUP BY ALL
