SELECT zone_id,
       (row_number() OVER (PARTITION BY zone_id ORDER BY share_pct DESC NULLS LAST, market_id))::INT
           AS position,
       market_id, state, share_pct, dominant_hp, avg_farm_ha, irrigation_pct, smallholder_pct
FROM markets
WHERE state <> 'Others'
QUALIFY position <= 5
