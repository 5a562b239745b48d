-- uses: listed_countries
WITH sales AS (
    SELECT DISTINCT reporter_code, r.country_name AS reporter_name, year, partner_code
    FROM trade_flows
    JOIN listed_countries r ON r.m49_code = reporter_code
    JOIN listed_countries p ON p.m49_code = partner_code
    WHERE flow_code = 'X' AND year IS NOT NULL AND fob_value_usd > 0
      AND reporter_code <> partner_code
), years AS (
    SELECT reporter_code, reporter_name, year, count(*) AS destinations,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM sales earlier
               WHERE earlier.reporter_code = s.reporter_code
                 AND earlier.partner_code = s.partner_code AND earlier.year < s.year
           )) AS new_destinations
    FROM sales s GROUP BY reporter_code, reporter_name, year
), starts AS (
    SELECT reporter_code, min(year) AS first_year, arg_min(destinations, year) AS base
    FROM years GROUP BY reporter_code
)
SELECT years.*, first_year, (destinations - base) / base * 100 AS expansion_pct
FROM years JOIN starts USING (reporter_code)
