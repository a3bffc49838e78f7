-- Retention rate by month index and cohort, long form (DuckDB).
-- uses cohorts
SELECT month_index, cohort_ym, CAST(rate_c AS DOUBLE) / 100 AS retention_rate FROM cohorts
