-- The eight product groups with the most catalogue articles (DuckDB).
SELECT product_group_name, COUNT(*) AS articles FROM articles
GROUP BY product_group_name ORDER BY articles DESC, product_group_name ASC NULLS LAST LIMIT 8
