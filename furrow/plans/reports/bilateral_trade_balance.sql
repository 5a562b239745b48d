-- uses: listed_countries
WITH lines AS (
    SELECT year, reporter_code, flow_code, partner_code,
           max(primary_value_usd)::TEXT::DECIMAL(38, 9) AS value
    FROM trade_flows
    WHERE flow_code IN ('X', 'M') AND year IS NOT NULL AND reporter_code <> partner_code
    GROUP BY year, reporter_code, flow_code, partner_code, fob_value_usd, qty
), pairs AS (
    SELECT year, reporter_code, partner_code, sum(value) FILTER (flow_code = 'X') AS sold,
           sum(value) FILTER (flow_code = 'M') AS bought
    FROM lines GROUP BY ALL
)
SELECT own.year, own.reporter_code, r.country_name AS reporter_name, own.partner_code,
       p.country_name AS partner_name, own.sold::DOUBLE AS exports_usd,
       own.bought::DOUBLE AS imports_usd,
       coalesce(own.sold - own.bought, own.sold, -own.bought)::DOUBLE AS balance_usd,
       mirror.bought::DOUBLE AS mirror_imports_usd
FROM pairs own
JOIN listed_countries r ON r.m49_code = own.reporter_code
JOIN listed_countries p ON p.m49_code = own.partner_code
LEFT JOIN pairs mirror ON mirror.year = own.year
    AND mirror.reporter_code = own.partner_code AND mirror.partner_code = own.reporter_code
