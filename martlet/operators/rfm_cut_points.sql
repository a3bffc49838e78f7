-- Exact interpolated quartiles of the three RFM measures over all customers (DuckDB).
WITH fact AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price
  FROM transactions_train
), base AS (
  SELECT customer_id, CAST(DATE '2020-09-22' - MAX(t_dat) AS DOUBLE) AS recency_days,
         CAST(COUNT(*) AS DOUBLE) AS frequency, CAST(ROUND(SUM(price), 2) AS DOUBLE) AS monetary
  FROM fact GROUP BY customer_id
), long AS (
  SELECT 'recency_days' AS measure, recency_days AS v FROM base
  UNION ALL SELECT 'frequency', frequency FROM base
  UNION ALL SELECT 'monetary', monetary FROM base
)
SELECT measure,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
FROM long GROUP BY measure
