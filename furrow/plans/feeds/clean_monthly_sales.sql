SELECT market_id, country, year, month,
       CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
            THEN make_date(year, month, 1) END AS month_date,
       CASE trim(hp_category, ' ') WHEN '< 40 HP' THEN 'sub40HP'
                                   WHEN '40 < 100 HP' THEN 'mid40to100HP'
                                   WHEN '100+ HP' THEN 'plus100HP'
                                   ELSE trim(hp_category, ' ') END AS hp_category,
       drive_type, units_sold
FROM monthly_sales LEFT JOIN markets USING (market_id)
