-- Spend by club membership crossed with news subscription (DuckDB).
-- uses fact
WITH base AS (
  SELECT customer_id, CAST(DATE '2020-09-22' - MAX(t_dat) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(ROUND(SUM(price), 2) AS DECIMAL(38,2)) AS monetary_d
  FROM fact GROUP BY customer_id
), cust AS (
  SELECT customer_id, COALESCE(FN, 0) AS FN, club_member_status,
         CASE WHEN age IS NULL OR isnan(age) THEN NULL WHEN trunc(age) < 0 THEN NULL
              ELSE CAST(trunc(age) AS INTEGER) END AS age
  FROM customers
), g AS (
  SELECT (CASE WHEN c.club_member_status = 'ACTIVE' THEN 'member' ELSE 'non_member' END || '/' ||
             CASE WHEN c.FN = 1 THEN 'subscribed' ELSE 'unsubscribed' END) AS audience, COUNT(DISTINCT r.customer_id) AS customers, SUM(r.monetary_d) AS s,
         SUM(CAST(r.monetary_d * 100 AS HUGEINT)) AS c
  FROM base r JOIN cust c ON c.customer_id = r.customer_id GROUP BY 1
)
SELECT audience, customers, CAST(ROUND(s, 0) AS DOUBLE) AS spend,
       CAST(sign(c) * sign((SELECT SUM(c) FROM g)) * ((CAST(20000 AS HUGEINT) * abs(c) + abs((SELECT SUM(c) FROM g))) // NULLIF(2 * abs((SELECT SUM(c) FROM g)), 0)) AS DOUBLE) / 100 AS spend_share,
       CAST(sign(c) * sign(customers * 100) * ((CAST(200 AS HUGEINT) * abs(c) + abs(customers * 100)) // NULLIF(2 * abs(customers * 100), 0)) AS DOUBLE) / 100 AS spend_per_customer FROM g
