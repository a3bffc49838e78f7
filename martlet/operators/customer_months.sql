-- Item count and unrounded spend per month, channel and customer (DuckDB).
WITH fact AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price, sales_channel_id AS channel
  FROM transactions_train
)
SELECT CAST(date_trunc('month', t_dat) AS DATE) AS month_date, channel, customer_id,
       COUNT(*) AS n, CAST(SUM(price) AS DOUBLE) AS customer_gmv
FROM fact GROUP BY ALL
