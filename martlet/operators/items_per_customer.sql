-- Items per (per-channel) customer by month (DuckDB).
-- uses monthly
WITH mt AS (
  SELECT month_date, SUM(CAST(gmv_d * 100 AS HUGEINT)) AS c, CAST(SUM(items) AS BIGINT) AS items,
         CAST(SUM(customers) AS BIGINT) AS customers
  FROM monthly GROUP BY month_date
)
SELECT month_date, items, customers, CAST(sign(items) * sign(customers) * ((CAST(200 AS HUGEINT) * abs(items) + abs(customers)) // NULLIF(2 * abs(customers), 0)) AS DOUBLE) / 100 AS items_per_customer FROM mt
