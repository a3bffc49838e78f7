-- Spend and its percentage by age band, top 10 (DuckDB).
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
), age_set AS (
  SELECT CASE WHEN c.age < 18 THEN 'under_18' WHEN c.age < 25 THEN '18_24' WHEN c.age < 35 THEN '25_34'
            WHEN c.age < 45 THEN '35_44' WHEN c.age IS NULL THEN 'unknown' ELSE '45_plus' END AS age_group, COUNT(*) AS customers, CAST(ROUND(SUM(r.monetary_d), 0) AS DOUBLE) AS spend
  FROM base r JOIN cust c ON c.customer_id = r.customer_id GROUP BY 1
), g AS (
  SELECT age_group, spend FROM age_set ORDER BY spend DESC NULLS LAST, age_group ASC NULLS LAST LIMIT 10
)
SELECT age_group, spend, 100.0 * spend / SUM(spend) OVER () AS spend_pct FROM g
