SELECT zone_id,
       row_number() OVER (PARTITION BY zone_id ORDER BY share_pct NULLS LAST, market_id)::INT
           AS position,
       market_id, state, share_pct, dominant_hp, key_crop, avg_farm_ha, irrigation_pct,
       smallholder_pct
FROM markets
WHERE state IN ('Drail Delta', 'Haskavña', 'Oskum, East', 'Quelask', 'Others')
