-- uses: bronze_trade_responses
SELECT try_cast(regexp_extract(period, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS year,
       reporter_desc AS exporter_country, reporter_code AS exporter_code,
       partner_desc AS partner_country, primary_value AS trade_value_usd, net_wgt AS net_weight_kg,
       qty AS quantity_units, cmd_code AS hs_code, flow_code AS flow_type
FROM bronze_trade_responses
WHERE primary_value > 0
