-- Min, max and unweighted mean retention over cohort cells (DuckDB).
-- uses cohorts
SELECT CAST(MIN(rate_c) AS DOUBLE) / 100 AS min_rate, CAST(MAX(rate_c) AS DOUBLE) / 100 AS max_rate,
       CAST(sign(SUM(rate_c)) * sign(COUNT(*) * 100) * ((CAST(200 AS HUGEINT) * abs(SUM(rate_c)) + abs(COUNT(*) * 100)) // NULLIF(2 * abs(COUNT(*) * 100), 0)) AS DOUBLE) / 100 AS avg_rate
FROM cohorts
