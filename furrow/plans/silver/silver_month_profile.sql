SELECT market_id, month, (((month::BIGINT + 2) % 12 + 12) % 12 + 1)::INT AS calendar_month,
       month_name, avg_share_pct,
       round(sum(avg_share_pct::TEXT::DECIMAL(38, 9)) OVER months, 2)::DOUBLE
           AS cumulative_share_pct,
       season_label,
       CASE WHEN calendar_month IN (6, 7, 8) THEN 'HIGH'
            WHEN calendar_month IN (12, 1, 2) THEN 'LOW'
            ELSE 'MEDIUM' END AS season_group,
       notes
FROM month_profile
WINDOW months AS (PARTITION BY market_id ORDER BY month NULLS FIRST)
