-- Monthly GMV, items, customers, repeat customers and repurchase rate per channel (DuckDB).
WITH fact AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price, sales_channel_id AS channel
  FROM transactions_train
), per_customer AS (
  SELECT CAST(date_trunc('month', t_dat) AS DATE) AS month_date, channel, customer_id,
         COUNT(*) AS n, SUM(price) AS spend
  FROM fact GROUP BY ALL
), agg AS (
  SELECT month_date, channel, SUM(spend) AS spend, CAST(SUM(n) AS BIGINT) AS items,
         COUNT(*) AS customers, CAST(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers
  FROM per_customer GROUP BY month_date, channel
)
SELECT month_date, channel, CAST(ROUND(spend, 2) AS DOUBLE) AS gmv, items, customers,
       repeat_customers,
       CAST((20000 * repeat_customers + customers) // (2 * customers) AS DOUBLE) / 100 AS repurchase_rate
FROM agg
