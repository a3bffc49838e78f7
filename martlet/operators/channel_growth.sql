-- GMV growth per channel between two September-August years (DuckDB).
-- uses monthly
WITH s AS (
  SELECT channel,
         SUM(CASE WHEN month_date BETWEEN DATE '2018-09-01' AND DATE '2019-08-31' THEN CAST(gmv_d * 100 AS HUGEINT) END) AS b,
         SUM(CASE WHEN month_date BETWEEN DATE '2019-09-01' AND DATE '2020-08-31' THEN CAST(gmv_d * 100 AS HUGEINT) END) AS c
  FROM monthly GROUP BY channel
)
SELECT channel, CAST(b AS DOUBLE) / 100 AS base_gmv, CAST(c AS DOUBLE) / 100 AS current_gmv,
       CAST(sign((c - b)) * sign(b) * ((CAST(20000 AS HUGEINT) * abs((c - b)) + abs(b)) // NULLIF(2 * abs(b), 0)) AS DOUBLE) / 100 AS growth FROM s
