-- uses: latest_top_exporters
SELECT *, '$' || format('{:,.3f}', export_value_usd_bn) || 'B' AS value_text,
       format('{:,}', round(total_units_exported)::BIGINT) AS units_text
FROM (
    SELECT ['country', 'year'][grouping(exporter_country) + 1] AS level, exporter_country,
           data_year, exporter_country || '_' || data_year AS pk,
           sum(export_value_usd_bn::DECIMAL(38, 3))::DOUBLE AS export_value_usd_bn,
           sum(total_units) AS total_units_exported
    FROM latest_top_exporters
    GROUP BY data_year, ROLLUP (exporter_country)
)
