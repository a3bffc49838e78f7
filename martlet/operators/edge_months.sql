-- Channel-summed totals for the first three and last three months (DuckDB).
-- uses monthly
WITH m AS (
  SELECT month_date, SUM(gmv_d) AS gmv_d, CAST(SUM(items) AS BIGINT) AS items,
         CAST(SUM(customers) AS BIGINT) AS customers
  FROM monthly GROUP BY month_date
)
SELECT month_date, CAST(gmv_d AS DOUBLE) AS gmv, items, customers FROM m
WHERE month_date IN (SELECT month_date FROM m ORDER BY month_date LIMIT 3)
   OR month_date IN (SELECT month_date FROM m ORDER BY month_date DESC LIMIT 3)
