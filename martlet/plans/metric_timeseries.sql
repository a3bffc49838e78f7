-- Daily sales bucketed to months per channel (DuckDB).
-- uses fact
WITH daily AS (
  SELECT t_dat, channel, CAST(ROUND(SUM(price), 2) AS DECIMAL(38,2)) AS gmv_d, COUNT(*) AS items,
         COUNT(DISTINCT customer_id) AS customers
  FROM fact GROUP BY t_dat, channel
)
SELECT CAST(date_trunc('month', t_dat) AS DATE) AS date, channel, CAST(SUM(gmv_d) AS DOUBLE) AS gmv,
       CAST(SUM(items) AS BIGINT) AS items, AVG(customers) AS avg_daily_customers
FROM daily GROUP BY ALL
