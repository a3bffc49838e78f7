-- GMV growth, first half 2020 against first half 2019 (DuckDB).
-- uses monthly
WITH s AS (
  SELECT SUM(CASE WHEN month_date BETWEEN DATE '2019-01-01' AND DATE '2019-06-30' THEN CAST(gmv_d * 100 AS HUGEINT) END) AS b,
         SUM(CASE WHEN month_date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30' THEN CAST(gmv_d * 100 AS HUGEINT) END) AS c
  FROM monthly
)
SELECT CAST(b AS DOUBLE) / 100 AS base_gmv, CAST(c AS DOUBLE) / 100 AS current_gmv,
       CAST(sign((c - b)) * sign(b) * ((CAST(20000 AS HUGEINT) * abs((c - b)) + abs(b)) // NULLIF(2 * abs(b), 0)) AS DOUBLE) / 100 AS growth FROM s
