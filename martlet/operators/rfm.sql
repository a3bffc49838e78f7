-- RFM quartile scores and value segments (DuckDB).
WITH fact AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price
  FROM transactions_train
), base AS (
  SELECT customer_id, CAST(DATE '2020-09-22' - MAX(t_dat) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(ROUND(SUM(price), 2) AS DOUBLE) AS monetary
  FROM fact GROUP BY customer_id
), cuts AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
         quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS f,
         quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m
  FROM base
), scored AS (
  SELECT b.*,
    5 - CASE WHEN recency_days <= r[1] THEN 1 WHEN recency_days <= r[2] THEN 2
             WHEN recency_days <= r[3] THEN 3 ELSE 4 END AS r_score,
    CASE WHEN frequency <= f[1] THEN 1 WHEN frequency <= f[2] THEN 2
         WHEN frequency <= f[3] THEN 3 ELSE 4 END AS f_score,
    CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2
         WHEN monetary <= m[3] THEN 3 ELSE 4 END AS m_score
  FROM base b, cuts
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       CASE WHEN r_score + f_score + m_score <= 4 THEN 'at_risk'
            WHEN r_score + f_score + m_score <= 7 THEN 'regular'
            WHEN r_score + f_score + m_score <= 10 THEN 'potential'
            ELSE 'high_value' END AS segment
FROM scored
