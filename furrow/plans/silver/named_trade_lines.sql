-- The silver trade flows without the two columns that depend on which copy of a line is kept.
SELECT year, reporter_code AS reporter_m49, r.iso2_code AS reporter_iso2,
       r.country_name AS reporter_name, flow_code,
       CASE flow_code WHEN 'X' THEN 'Export' WHEN 'M' THEN 'Import' ELSE flow_code END
           AS flow_label,
       partner_code AS partner_m49, p.iso2_code AS partner_iso2, p.country_name AS partner_name,
       qty AS quantity_units, fob_value_usd,
       CASE WHEN qty > 0 THEN round(fob_value_usd / qty) END AS usd_per_unit
FROM (
    SELECT DISTINCT year, reporter_code, flow_code, partner_code, fob_value_usd, qty
    FROM trade_flows
)
LEFT JOIN country_codes r ON r.m49_code = reporter_code
LEFT JOIN country_codes p ON p.m49_code = partner_code
