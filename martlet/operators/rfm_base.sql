-- Per-customer recency (days before 2020-09-22), item rows and spend (DuckDB).
WITH fact AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price
  FROM transactions_train
)
SELECT customer_id, CAST(DATE '2020-09-22' - MAX(t_dat) AS INTEGER) AS recency_days,
       COUNT(*) AS frequency, CAST(ROUND(SUM(price), 2) AS DOUBLE) AS monetary
FROM fact GROUP BY customer_id
