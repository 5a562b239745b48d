-- uses: value_chain_inferred_load
SELECT ['zone', 'stage'][grouping(zone_id) + 1] AS level, zone_id, stage,
       sum(margin_pct)::BIGINT AS total_value_add, count(*) AS stage_count
FROM value_chain_inferred_load
GROUP BY GROUPING SETS ((zone_id), (stage))
