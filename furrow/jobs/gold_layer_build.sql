-- uses: gold_json_export
SELECT table_name, row_count, count(*)::INT + 2 AS column_count,
       sum(row_count - non_null_count)::BIGINT AS null_cells
FROM gold_json_export
GROUP BY table_name, row_count
