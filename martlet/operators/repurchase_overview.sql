-- Statistics of the channel-averaged monthly repurchase rate (DuckDB).
-- uses monthly
WITH pm AS (
  SELECT month_date, SUM(rate_c) AS s, COUNT(*) AS n FROM monthly GROUP BY month_date
)
SELECT CAST(sign(arg_min(s, s / n)) * sign(arg_min(n, s / n) * 100) * ((CAST(200 AS HUGEINT) * abs(arg_min(s, s / n)) + abs(arg_min(n, s / n) * 100)) // NULLIF(2 * abs(arg_min(n, s / n) * 100), 0)) AS DOUBLE) / 100 AS min_rate,
       CAST(sign(arg_max(s, s / n)) * sign(arg_max(n, s / n) * 100) * ((CAST(200 AS HUGEINT) * abs(arg_max(s, s / n)) + abs(arg_max(n, s / n) * 100)) // NULLIF(2 * abs(arg_max(n, s / n) * 100), 0)) AS DOUBLE) / 100 AS max_rate,
       CAST(sign(SUM(60 * s // n)) * sign(COUNT(*) * 6000) * ((CAST(200 AS HUGEINT) * abs(SUM(60 * s // n)) + abs(COUNT(*) * 6000)) // NULLIF(2 * abs(COUNT(*) * 6000), 0)) AS DOUBLE) / 100 AS avg_rate
FROM pm
