-- The 20 month x product group cells with the highest GMV (DuckDB).
-- uses fact
WITH category AS (
  SELECT strftime(CAST(date_trunc('month', f.t_dat) AS DATE), '%Y-%m') AS month,
         CAST(date_trunc('month', f.t_dat) AS DATE) AS month_date,
         a.product_group_name AS product_group, a.department_name AS department,
         CAST(ROUND(SUM(f.price), 2) AS DECIMAL(38,2)) AS gmv_d, COUNT(*) AS items,
         COUNT(DISTINCT f.customer_id) AS customers
  FROM fact f JOIN articles a ON a.article_id = f.article_id GROUP BY ALL
)
SELECT month, product_group, CAST(SUM(gmv_d) AS DOUBLE) AS gmv, CAST(SUM(items) AS BIGINT) AS items
FROM category GROUP BY month, product_group
ORDER BY SUM(gmv_d) DESC NULLS LAST, month ASC NULLS LAST, product_group ASC NULLS LAST LIMIT 20
