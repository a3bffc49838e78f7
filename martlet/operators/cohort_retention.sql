-- Monthly cohort retention: active members of each cohort per month since first purchase (DuckDB).
-- uses cohorts
SELECT cohort_ym, month_index, active_customers, cohort_size, CAST(rate_c AS DOUBLE) / 100 AS retention_rate FROM cohorts
