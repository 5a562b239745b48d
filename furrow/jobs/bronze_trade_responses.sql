-- uses: response_records
SELECT file_id, item ->> 'period' AS period,
       CASE WHEN code = trunc(code) THEN try_cast(code AS BIGINT) END AS reporter_code,
       item ->> 'reporterDesc' AS reporter_desc, item ->> 'partnerDesc' AS partner_desc,
       CASE WHEN isfinite(worth) THEN worth END AS primary_value,
       CASE WHEN isfinite(weight) THEN weight END AS net_wgt,
       CASE WHEN isfinite(quantity) THEN quantity END AS qty,
       item ->> 'cmdCode' AS cmd_code, item ->> 'flowCode' AS flow_code
FROM (
    SELECT *, try_cast(item ->> 'reporterCode' AS DOUBLE) AS code,
           try_cast(item ->> 'primaryValue' AS DOUBLE) AS worth,
           try_cast(item ->> 'netWgt' AS DOUBLE) AS weight,
           try_cast(item ->> 'qty' AS DOUBLE) AS quantity
    FROM response_records
    WHERE feed = 'trade'
)
