-- The customer dimension: flags default to 0, unusable ages become NULL (DuckDB).
SELECT customer_id, CAST(COALESCE(FN, 0) AS INTEGER) AS FN, CAST(COALESCE(Active, 0) AS INTEGER) AS Active,
       club_member_status, fashion_news_frequency,
       CASE WHEN age IS NULL OR isnan(age) THEN NULL WHEN trunc(age) < 0 THEN NULL
            ELSE CAST(trunc(age) AS INTEGER) END AS age,
       postal_code
FROM customers
