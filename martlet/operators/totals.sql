-- Headline GMV (4 places), items and distinct customers as text (DuckDB).
-- uses monthly, fact
SELECT 'gmv' AS metric, CAST(CAST(ROUND((SELECT SUM(price) FROM fact), 4) AS DECIMAL(38,4)) AS VARCHAR) AS value
UNION ALL SELECT 'items', CAST((SELECT SUM(items) FROM monthly) AS VARCHAR)
UNION ALL SELECT 'customers', CAST((SELECT COUNT(DISTINCT customer_id) FROM fact) AS VARCHAR)
