-- GMV growth against the same month one year earlier (DuckDB).
-- uses monthly
WITH mt AS (
  SELECT month_date, SUM(CAST(gmv_d * 100 AS HUGEINT)) AS c, CAST(SUM(items) AS BIGINT) AS items,
         CAST(SUM(customers) AS BIGINT) AS customers
  FROM monthly GROUP BY month_date
)
SELECT a.month_date, CAST(a.c AS DOUBLE) / 100 AS gmv, CAST(b.c AS DOUBLE) / 100 AS gmv_prior,
       CAST(sign((a.c - b.c)) * sign(b.c) * ((CAST(20000 AS HUGEINT) * abs((a.c - b.c)) + abs(b.c)) // NULLIF(2 * abs(b.c), 0)) AS DOUBLE) / 100 AS yoy_growth
FROM mt a LEFT JOIN mt b ON b.month_date = CAST(a.month_date - INTERVAL 12 MONTH AS DATE)
