-- First purchase month (cohort) of each customer (DuckDB).
SELECT customer_id, strftime(MIN(CAST(t_dat AS DATE)), '%Y-%m') AS cohort_ym
FROM transactions_train GROUP BY customer_id
