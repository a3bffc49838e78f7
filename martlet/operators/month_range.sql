-- First and last month with sales and distinct months (DuckDB).
-- uses monthly
SELECT MIN(month_date) AS first_month, MAX(month_date) AS last_month,
       COUNT(DISTINCT month_date) AS months FROM monthly
