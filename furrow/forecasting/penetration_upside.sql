WITH sized AS (
    SELECT *, vehicles_per_kha / nullif(national_avg_kha, 0) AS x, 1 + cagr_forecast_pct / 100 AS g,
           try_cast(trunc(share_pct / 100 * 912000) AS BIGINT) AS units,
           CASE WHEN x < 1 THEN 1 / nullif(x, 0) WHEN x >= 1 THEN 1 END AS headroom,
           try_cast(trunc(headroom * units * 1.6) AS BIGINT) AS potential_units
    FROM markets
)
SELECT market_id, zone_id, state, units AS current_units_est, potential_units,
       potential_units - units AS upside_units,
       try_cast(trunc(units * (g * g)) AS BIGINT) AS projected_units,
       (sum(potential_units - units) OVER (PARTITION BY zone_id))::BIGINT AS zone_upside_units
FROM sized
