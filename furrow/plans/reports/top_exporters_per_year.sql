-- uses: gold_top_exporters
SELECT year, export_rank, reporter_name, reporter_iso2, total_fob_value_bn_usd, value_share_pct
FROM gold_top_exporters
WHERE summary_type = 'annual' AND export_rank <= 5
