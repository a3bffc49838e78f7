-- Total GMV, items and GMV per item (DuckDB).
-- uses fact
WITH a AS (SELECT SUM(price) AS s, COUNT(*) AS items FROM fact)
SELECT CAST(ROUND(s, 2) AS DOUBLE) AS gmv, items,
       CAST(sign(CAST(s * 1000000000000 AS HUGEINT)) * sign(items * 1000000000000) * ((CAST(20000 AS HUGEINT) * abs(CAST(s * 1000000000000 AS HUGEINT)) + abs(items * 1000000000000)) // NULLIF(2 * abs(items * 1000000000000), 0)) AS DOUBLE) / 10000 AS unit_price
FROM a
