-- Daily sales per day and channel, from the raw transactions (DuckDB).
WITH fact AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price,
         sales_channel_id AS channel
  FROM transactions_train
), agg AS (
  SELECT t_dat AS date, channel, SUM(price) AS spend, COUNT(*) AS items,
         COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT article_id) AS articles,
         COUNT(price) AS priced
  FROM fact GROUP BY t_dat, channel
)
SELECT date, channel, CAST(ROUND(spend, 2) AS DOUBLE) AS gmv, items, customers, articles,
       CAST((200 * CAST(spend * 1000000000000 AS HUGEINT) + priced * 1000000000000)
            // NULLIF(2 * priced * 1000000000000, 0) AS DOUBLE) / 100 AS avg_price
FROM agg
