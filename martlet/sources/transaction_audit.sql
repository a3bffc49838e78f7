-- Failing transactions, their share and their GMV for each check (DuckDB).
WITH checked AS (
  SELECT CASE WHEN NOT isnan(price) THEN CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) END AS price, unnest([
    {'name': 'unknown_customer', 'bad': customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)},
    {'name': 'unknown_article', 'bad': article_id IS NULL OR article_id NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL)},
    {'name': 'missing_price', 'bad': price IS NULL OR isnan(price)},
    {'name': 'unnamed_channel', 'bad': COALESCE(sales_channel_id NOT IN (1, 2), TRUE)}]) AS c
  FROM transactions_train
)
SELECT c.name AS check_name, COUNT(*) FILTER (c.bad) AS failed_rows, 100.0 * COUNT(*) FILTER (c.bad) / COUNT(*) AS row_share,
       CAST(SUM(price) FILTER (c.bad) AS DOUBLE) AS gmv
FROM checked GROUP BY c.name
