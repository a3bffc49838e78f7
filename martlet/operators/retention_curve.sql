-- Unweighted mean retention per month index (DuckDB).
-- uses cohorts
SELECT month_index, COUNT(*) AS cohorts, CAST(sign(SUM(rate_c)) * sign(COUNT(*) * 100) * ((CAST(200 AS HUGEINT) * abs(SUM(rate_c)) + abs(COUNT(*) * 100)) // NULLIF(2 * abs(COUNT(*) * 100), 0)) AS DOUBLE) / 100 AS avg_retention
FROM cohorts GROUP BY month_index
