-- Customers by membership status text and cleaned news flag (DuckDB).
WITH cust AS (
  SELECT customer_id, COALESCE(FN, 0) AS FN, club_member_status,
         CASE WHEN age IS NULL OR isnan(age) THEN NULL WHEN trunc(age) < 0 THEN NULL
              ELSE CAST(trunc(age) AS INTEGER) END AS age
  FROM customers
)
SELECT club_member_status, CAST(FN AS INTEGER) AS FN, COUNT(*) AS customers FROM cust GROUP BY ALL
