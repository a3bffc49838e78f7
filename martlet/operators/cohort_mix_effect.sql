-- Retention of each cohort against the mean of its customers' groups (DuckDB).
-- uses customer_segment_profile
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', t_dat) AS DATE) AS month FROM transactions_train
), first_buy AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(t_dat)) AS DATE) AS cohort,
         arg_min(sales_channel_id, (CAST(t_dat AS DATE), sales_channel_id)) AS channel
  FROM transactions_train GROUP BY customer_id
), member AS (
  SELECT cohort, channel, age_group, audience,
         100.0 * (SELECT COUNT(*) FROM months m WHERE m.customer_id = f.customer_id
                  AND date_diff('month', cohort, month) BETWEEN 1 AND 12) / 12 AS kept
  FROM first_buy f LEFT JOIN customer_segment_profile p ON p.customer_id = f.customer_id
  WHERE date_diff('month', cohort, (SELECT MAX(month) FROM months)) >= 12
), likely AS (SELECT *, AVG(kept) OVER (PARTITION BY channel, age_group, audience) AS expected FROM member)
SELECT strftime(cohort, '%Y-%m') AS cohort_ym, COUNT(*) AS customers, ROUND(AVG(kept), 2) AS observed,
       ROUND(AVG(expected), 2) AS expected, ROUND(AVG(kept) - AVG(expected), 2) + 0.0 AS effect
FROM likely GROUP BY cohort
