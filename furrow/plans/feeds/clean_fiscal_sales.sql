SELECT market_id, country,
       try_cast(regexp_extract(fiscal_year, '^\s*(\+?\d+)\s*(-|$)', 1) AS INT) AS calendar_year,
       'FY' || fiscal_year[3:4] || '-' || fiscal_year[6:7] AS fiscal_year_label,
       value::BIGINT * 1000 AS units_sold, value AS units_sold_thousands, notes
FROM fiscal_sales LEFT JOIN markets USING (market_id)
WHERE vehicle_type = 'Haulers'
