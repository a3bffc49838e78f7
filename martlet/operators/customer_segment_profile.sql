-- Per RFM customer: segment, spend, age band and audience (DuckDB).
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
), cust AS (
  SELECT customer_id, COALESCE(FN, 0) AS FN, club_member_status,
         CASE WHEN age IS NULL OR isnan(age) THEN NULL WHEN trunc(age) < 0 THEN NULL
              ELSE CAST(trunc(age) AS INTEGER) END AS age
  FROM customers
)
SELECT r.customer_id, r.segment, CAST(r.monetary_d AS DOUBLE) AS monetary,
       CASE WHEN c.customer_id IS NULL THEN NULL ELSE CASE WHEN c.age < 18 THEN 'under_18' WHEN c.age < 25 THEN '18_24' WHEN c.age < 35 THEN '25_34'
            WHEN c.age < 45 THEN '35_44' WHEN c.age IS NULL THEN 'unknown' ELSE '45_plus' END END AS age_group,
       CASE WHEN c.customer_id IS NULL THEN NULL ELSE (CASE WHEN c.club_member_status = 'ACTIVE' THEN 'member' ELSE 'non_member' END || '/' ||
             CASE WHEN c.FN = 1 THEN 'subscribed' ELSE 'unsubscribed' END) END AS audience
FROM rfm r LEFT JOIN cust c ON c.customer_id = r.customer_id
