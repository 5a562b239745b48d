-- uses: clean_fiscal_sales
SELECT market_id, country, calendar_year, fiscal_year_label, month_num,
       strftime(make_date(2000, month_num, 1), '%b') AS month_name,
       CASE WHEN month_num BETWEEN 6 AND 9 THEN 'Kharif (Jun–Sep)'
            WHEN month_num BETWEEN 3 AND 5 THEN 'Harvest / Slack (Mar–May)'
            ELSE 'Rabi (Oct–Feb)' END AS season,
       trunc(units_sold * pct_share / 100)::BIGINT AS estimated_units, pct_share
FROM (
    SELECT *, unnest(range(1, 13))::INT AS month_num,
           unnest([7.9, 4.8, 5.1, 6.4, 9.0, 10.6, 12.6, 9.6, 8.0, 6.2, 10.2, 9.6])::DOUBLE
               AS pct_share
    FROM clean_fiscal_sales
)
