WITH sold AS (
    SELECT product_group_name AS g, article_id, month(t_dat) AS m,
           coalesce(sum(price::VARCHAR::DECIMAL(38,12)) FILTER (NOT isnan(price)), 0) AS spend
    FROM transactions_train JOIN articles USING (article_id)
    WHERE t_dat::DATE BETWEEN DATE '2018-09-23' AND DATE '2020-09-22' GROUP BY ALL),
size AS (SELECT product_group_name AS g, count(*) AS n FROM articles GROUP BY ALL),
article AS (SELECT g, article_id, sum(spend) AS spend, row_number() OVER (PARTITION BY g ORDER BY sum(spend) DESC) AS k
            FROM sold GROUP BY g, article_id),
season AS (SELECT g, m, sum(spend) AS spend, row_number() OVER (PARTITION BY g ORDER BY sum(spend) DESC) AS k
           FROM sold GROUP BY g, m),
a AS (SELECT g, count(*) AS sold, sum(spend)::DOUBLE AS gmv, (sum(spend) FILTER (k <= (n + 9) // 10))::DOUBLE AS best
      FROM article JOIN size USING (g) GROUP BY g),
s AS (SELECT g, (sum(spend) FILTER (k <= 3))::DOUBLE AS best FROM season GROUP BY g)
SELECT g AS product_group, coalesce(gmv, 0) / n AS gmv_per_article, 100 * coalesce(sold, 0) / n AS sold_share,
       100 * a.best / nullif(gmv, 0) AS bestseller_share, 100 * s.best / nullif(gmv, 0) AS season_share
FROM size LEFT JOIN a USING (g) LEFT JOIN s USING (g)
