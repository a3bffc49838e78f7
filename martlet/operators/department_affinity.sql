-- Department pairs that share baskets, with their lift over chance (DuckDB).
WITH held AS (
  SELECT DISTINCT customer_id, sales_channel_id, CAST(t_dat AS DATE) AS day, department_name AS d
  FROM transactions_train JOIN articles USING (article_id)
), basket AS (
  SELECT *, DENSE_RANK() OVER (ORDER BY customer_id, sales_channel_id, day) AS b FROM held
), alone AS (SELECT d, COUNT(*) AS n FROM basket GROUP BY d)
SELECT x.d AS department_a, y.d AS department_b, COUNT(*) AS baskets,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT b) FROM basket) / (CAST(ANY_VALUE(a.n) AS DOUBLE) * ANY_VALUE(z.n)) AS lift
FROM basket x JOIN basket y ON x.b = y.b AND x.d < y.d JOIN alone a ON a.d = x.d JOIN alone z ON z.d = y.d
GROUP BY x.d, y.d
