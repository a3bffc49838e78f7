-- Month x channel cells without sales and the channel share they miss (DuckDB).
-- uses monthly
WITH span AS (
  SELECT CAST(unnest(generate_series(MIN(month_date), MAX(month_date), INTERVAL 1 MONTH)) AS DATE) AS month_date
  FROM monthly
), ch AS (
  SELECT channel, SUM(CAST(gmv_d * 100 AS HUGEINT)) AS c, COUNT(gmv_d) AS m FROM monthly GROUP BY channel
)
SELECT s.month_date, ch.channel, CAST(sign(ch.c) * sign(ch.c * ch.m) * ((CAST(20000 AS HUGEINT) * abs(ch.c) + abs(ch.c * ch.m)) // NULLIF(2 * abs(ch.c * ch.m), 0)) AS DOUBLE) / 100 AS est_share
FROM span s CROSS JOIN ch
WHERE NOT EXISTS (SELECT 1 FROM monthly x WHERE x.month_date = s.month_date AND x.channel = ch.channel)
