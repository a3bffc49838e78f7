-- Customer share, mean item count and spend share per RFM segment (DuckDB).
-- uses fact
WITH base AS (
  SELECT customer_id, CAST(DATE '2020-09-22' - MAX(t_dat) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(ROUND(SUM(price), 2) AS DECIMAL(38,2)) AS monetary_d
  FROM fact GROUP BY customer_id
), cuts AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
         quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS f,
         quantile_cont(CAST(monetary_d AS DOUBLE), [0.25, 0.5, 0.75]) AS m
  FROM base
), scored AS (
  SELECT b.*,
    5 - CASE WHEN recency_days <= r[1] THEN 1 WHEN recency_days <= r[2] THEN 2
             WHEN recency_days <= r[3] THEN 3 ELSE 4 END AS r_score,
    CASE WHEN frequency <= f[1] THEN 1 WHEN frequency <= f[2] THEN 2
         WHEN frequency <= f[3] THEN 3 ELSE 4 END AS f_score,
    CASE WHEN CAST(monetary_d AS DOUBLE) <= m[1] THEN 1 WHEN CAST(monetary_d AS DOUBLE) <= m[2] THEN 2
         WHEN CAST(monetary_d AS DOUBLE) <= m[3] THEN 3 ELSE 4 END AS m_score
  FROM base b, cuts
), rfm AS (
  SELECT customer_id, recency_days, frequency, monetary_d, r_score, f_score, m_score,
         CASE WHEN r_score + f_score + m_score <= 4 THEN 'at_risk'
              WHEN r_score + f_score + m_score <= 7 THEN 'regular'
              WHEN r_score + f_score + m_score <= 10 THEN 'potential'
              ELSE 'high_value' END AS segment
  FROM scored
), g AS (
  SELECT segment, COUNT(*) AS customers, SUM(frequency) AS f, SUM(CAST(monetary_d * 100 AS HUGEINT)) AS c
  FROM rfm GROUP BY segment
)
SELECT segment, customers, CAST(sign(customers) * sign((SELECT SUM(customers) FROM g)) * ((CAST(20000 AS HUGEINT) * abs(customers) + abs((SELECT SUM(customers) FROM g))) // NULLIF(2 * abs((SELECT SUM(customers) FROM g)), 0)) AS DOUBLE) / 100 AS customer_share,
       CAST(sign(f) * sign(customers) * ((CAST(200 AS HUGEINT) * abs(f) + abs(customers)) // NULLIF(2 * abs(customers), 0)) AS DOUBLE) / 100 AS avg_frequency,
       CAST(sign(c) * sign((SELECT SUM(c) FROM g)) * ((CAST(20000 AS HUGEINT) * abs(c) + abs((SELECT SUM(c) FROM g))) // NULLIF(2 * abs((SELECT SUM(c) FROM g)), 0)) AS DOUBLE) / 100 AS spend_share
FROM g
