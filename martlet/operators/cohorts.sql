-- Active members and size of each cohort per month since its start, rates in hundredths of a percent (DuckDB).
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', t_dat) AS DATE) AS month FROM transactions_train
), joined AS (
  SELECT month, MIN(month) OVER (PARTITION BY customer_id) AS cohort FROM active
), counted AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_index, COUNT(*) AS active_customers
  FROM joined GROUP BY ALL
), sized AS (
  SELECT *, MAX(CASE WHEN month_index = 0 THEN active_customers END) OVER (PARTITION BY cohort) AS cohort_size FROM counted
)
SELECT strftime(cohort, '%Y-%m') AS cohort_ym, month_index, active_customers, cohort_size,
       (20000 * active_customers + cohort_size) // (2 * cohort_size) AS rate_c
FROM sized
