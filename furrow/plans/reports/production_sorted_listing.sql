SELECT row_number() OVER (
           ORDER BY year NULLS FIRST, vehicles_produced_units DESC NULLS LAST, market_id,
                    country NULLS FIRST, vehicles_exported_units NULLS FIRST
       ) AS position,
       year, market_id, country, vehicles_produced_units, vehicles_exported_units
FROM production
