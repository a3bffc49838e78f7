WITH day AS (SELECT DISTINCT customer_id, t_dat::DATE AS d FROM transactions_train),
next AS (SELECT *, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS returned FROM day)
SELECT customer_id, d AS last_purchase, d + 90 AS alert_date, returned FROM next
WHERE (returned IS NULL OR returned > d + 90) AND d + 90 <= (SELECT max(d) FROM day)
