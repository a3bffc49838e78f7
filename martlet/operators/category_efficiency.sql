-- Catalogue size, GMV, GMV per article and ranks per product group (DuckDB).
-- uses fact
WITH category AS (
  SELECT strftime(CAST(date_trunc('month', f.t_dat) AS DATE), '%Y-%m') AS month,
         CAST(date_trunc('month', f.t_dat) AS DATE) AS month_date,
         a.product_group_name AS product_group, a.department_name AS department,
         CAST(ROUND(SUM(f.price), 2) AS DECIMAL(38,2)) AS gmv_d, COUNT(*) AS items,
         COUNT(DISTINCT f.customer_id) AS customers
  FROM fact f JOIN articles a ON a.article_id = f.article_id GROUP BY ALL
), size AS (
  SELECT product_group_name AS product_group, COUNT(*) AS articles FROM articles GROUP BY 1
), g AS (
  SELECT product_group, SUM(CAST(gmv_d * 100 AS HUGEINT)) AS c FROM category GROUP BY 1
), j AS (
  SELECT s.product_group, s.articles, COALESCE(g.c, 0) AS c FROM size s LEFT JOIN g USING (product_group)
)
SELECT product_group, articles, CAST(c AS DOUBLE) / 100 AS gmv,
       CAST(sign(c) * sign(articles * 100) * ((CAST(20000 AS HUGEINT) * abs(c) + abs(articles * 100)) // NULLIF(2 * abs(articles * 100), 0)) AS DOUBLE) / 10000 AS gmv_per_article,
       CAST(RANK() OVER (ORDER BY articles DESC) AS INTEGER) AS rank_articles,
       CAST(RANK() OVER (ORDER BY c DESC) AS INTEGER) AS rank_gmv
FROM j
