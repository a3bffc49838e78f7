-- Monthly sales per product group and department for catalogued articles (DuckDB).
WITH fact AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price
  FROM transactions_train
)
SELECT strftime(CAST(date_trunc('month', f.t_dat) AS DATE), '%Y-%m') AS month,
       CAST(date_trunc('month', f.t_dat) AS DATE) AS month_date,
       a.product_group_name AS product_group, a.department_name AS department,
       CAST(ROUND(SUM(f.price), 2) AS DOUBLE) AS gmv, COUNT(*) AS items,
       COUNT(DISTINCT f.customer_id) AS customers
FROM fact f JOIN articles a ON a.article_id = f.article_id
GROUP BY ALL
