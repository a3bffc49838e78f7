-- The three months with the highest GMV (DuckDB).
-- uses monthly
WITH mt AS (
  SELECT month_date, SUM(CAST(gmv_d * 100 AS HUGEINT)) AS c, CAST(SUM(items) AS BIGINT) AS items,
         CAST(SUM(customers) AS BIGINT) AS customers
  FROM monthly GROUP BY month_date
)
SELECT month_date, CAST(c AS DOUBLE) / 100 AS gmv FROM mt ORDER BY c DESC, month_date LIMIT 3
