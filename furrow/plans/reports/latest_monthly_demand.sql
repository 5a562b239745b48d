-- uses: gold_monthly_demand
SELECT * FROM gold_monthly_demand WHERE year_start = (SELECT max(year_start) FROM annual_sales)
