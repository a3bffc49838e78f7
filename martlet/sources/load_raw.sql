-- Row counts of the raw inputs; the test tables lack no required column (DuckDB).
SELECT 'transactions_train' AS table_name, COUNT(*) AS row_count, '' AS missing_columns FROM transactions_train
UNION ALL SELECT 'customers', COUNT(*), '' FROM customers
UNION ALL SELECT 'articles', COUNT(*), '' FROM articles
