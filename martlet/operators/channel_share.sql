-- Channel share of GMV from the rounded daily values (DuckDB).
-- uses fact
WITH daily AS (
  SELECT t_dat AS date, channel, CAST(ROUND(SUM(price), 2) AS DECIMAL(38,2)) AS gmv_d
  FROM fact GROUP BY t_dat, channel
), ch AS (
  SELECT channel, SUM(CAST(gmv_d * 100 AS HUGEINT)) AS c FROM daily GROUP BY channel
), t AS (SELECT channel, c, SUM(c) OVER () AS total FROM ch)
SELECT channel, CASE channel WHEN 1 THEN 'online' WHEN 2 THEN 'store' END AS channel_name,
       CAST(sign(c) * sign(total) * ((CAST(20000 AS HUGEINT) * abs(c) + abs(total)) // NULLIF(2 * abs(total), 0)) AS DOUBLE) / 100 AS gmv_share,
       printf('%.2f%%', CAST(sign(c) * sign(total) * ((CAST(20000 AS HUGEINT) * abs(c) + abs(total)) // NULLIF(2 * abs(total), 0)) AS DOUBLE) / 100) AS gmv_share_text
FROM t
