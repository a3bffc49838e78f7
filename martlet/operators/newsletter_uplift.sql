-- Subscription rate and spend uplift of subscribers per membership value (DuckDB).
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
  SELECT CASE WHEN c.club_member_status = 'ACTIVE' THEN 'member' ELSE 'non_member' END AS member,
         COUNT(*) AS customers,
         COUNT(*) FILTER (WHERE c.FN = 1) AS n1, COUNT(*) FILTER (WHERE c.FN <> 1) AS n0,
         SUM(CAST(r.monetary_d * 100 AS HUGEINT)) FILTER (WHERE c.FN = 1) AS s1,
         SUM(CAST(r.monetary_d * 100 AS HUGEINT)) FILTER (WHERE c.FN <> 1) AS s0
  FROM base r JOIN cust c ON c.customer_id = r.customer_id GROUP BY 1
)
SELECT member, customers, CAST(sign(n1) * sign(customers) * ((CAST(20000 AS HUGEINT) * abs(n1) + abs(customers)) // NULLIF(2 * abs(customers), 0)) AS DOUBLE) / 100 AS subscribed_rate,
       CAST(sign(s1) * sign(n1 * 100) * ((CAST(200 AS HUGEINT) * abs(s1) + abs(n1 * 100)) // NULLIF(2 * abs(n1 * 100), 0)) AS DOUBLE) / 100 AS spend_subscribed,
       CAST(sign(s0) * sign(n0 * 100) * ((CAST(200 AS HUGEINT) * abs(s0) + abs(n0 * 100)) // NULLIF(2 * abs(n0 * 100), 0)) AS DOUBLE) / 100 AS spend_unsubscribed,
       CAST(sign((s1 * n0 - s0 * n1)) * sign((s0 * n1)) * ((CAST(20000 AS HUGEINT) * abs((s1 * n0 - s0 * n1)) + abs((s0 * n1))) // NULLIF(2 * abs((s0 * n1)), 0)) AS DOUBLE) / 100 AS uplift
FROM g
