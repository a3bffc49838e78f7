-- Age bands with spend share, spend per customer and cumulative share (DuckDB).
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
), bands AS (
  SELECT CASE WHEN c.age < 18 THEN 'under_18' WHEN c.age < 25 THEN '18_24' WHEN c.age < 35 THEN '25_34'
            WHEN c.age < 45 THEN '35_44' WHEN c.age IS NULL THEN 'unknown' ELSE '45_plus' END AS age_group, COUNT(*) AS customers, SUM(r.monetary_d) AS s,
         SUM(CAST(r.monetary_d * 100 AS HUGEINT)) AS c
  FROM base r JOIN cust c ON c.customer_id = r.customer_id GROUP BY 1
), w AS (
  SELECT *, SUM(c) OVER () AS total,
         SUM(c) OVER (ORDER BY c DESC NULLS LAST, age_group ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM bands
)
SELECT age_group, customers, CAST(ROUND(s, 0) AS DOUBLE) AS spend, CAST(sign(c) * sign(total) * ((CAST(20000 AS HUGEINT) * abs(c) + abs(total)) // NULLIF(2 * abs(total), 0)) AS DOUBLE) / 100 AS spend_share,
       CAST(sign(c) * sign(customers * 100) * ((CAST(200 AS HUGEINT) * abs(c) + abs(customers * 100)) // NULLIF(2 * abs(customers * 100), 0)) AS DOUBLE) / 100 AS spend_per_customer, CAST(sign(run) * sign(total) * ((CAST(20000 AS HUGEINT) * abs(run) + abs(total)) // NULLIF(2 * abs(total), 0)) AS DOUBLE) / 100 AS cum_share
FROM w
