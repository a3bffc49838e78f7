-- Sales per month and channel: exact GMV, rates in hundredths of a percent (DuckDB).
-- uses fact
WITH per_customer AS (
  SELECT CAST(date_trunc('month', t_dat) AS DATE) AS month_date, channel, customer_id,
         COUNT(*) AS n, SUM(price) AS spend
  FROM fact GROUP BY ALL
)
SELECT month_date, channel, CAST(ROUND(SUM(spend), 2) AS DECIMAL(38,2)) AS gmv_d,
       CAST(SUM(n) AS BIGINT) AS items, COUNT(*) AS customers,
       CAST(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers,
       CAST((20000 * SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*)) AS BIGINT)
         AS rate_c
FROM per_customer GROUP BY month_date, channel
