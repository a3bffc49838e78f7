-- Row count of each of the eight warehouse tables (DuckDB).
-- uses monthly, cohorts
SELECT 'dim_article' AS table_name, COUNT(*) AS row_count FROM articles
UNION ALL SELECT 'dim_customer', COUNT(*) FROM customers
UNION ALL SELECT 'fact_transaction', COUNT(*) FROM transactions_train
UNION ALL SELECT 'daily_sales', COUNT(*) FROM (SELECT DISTINCT CAST(t_dat AS DATE), sales_channel_id FROM transactions_train)
UNION ALL SELECT 'monthly_metrics', COUNT(*) FROM monthly
UNION ALL SELECT 'rfm', COUNT(*) FROM (SELECT DISTINCT customer_id FROM transactions_train)
UNION ALL SELECT 'cohort_retention', COUNT(*) FROM cohorts
UNION ALL SELECT 'category_monthly', COUNT(*) FROM (
  SELECT DISTINCT date_trunc('month', t_dat), product_group_name, department_name
  FROM transactions_train JOIN articles USING (article_id))
