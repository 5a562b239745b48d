SELECT market_id, year,
       coalesce((SELECT min(c.country_name) FROM country_codes c WHERE iso2_code = country_code),
                country) AS country_name,
       country_code, vehicles_produced_units, vehicles_exported_units, domestic_sales_estimate,
       round((vehicles_exported_units / nullif(vehicles_produced_units, 0) * 100)
           ::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS export_intensity_pct,
       round((domestic_sales_estimate / nullif(vehicles_produced_units, 0) * 100)
           ::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS domestic_retention_pct,
       (rank() OVER (PARTITION BY year ORDER BY vehicles_produced_units DESC NULLS LAST))::INT
           AS production_rank,
       notes
FROM production
