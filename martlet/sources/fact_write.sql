-- The fact table read back after one replace write: the cleaned rows (DuckDB).
SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id, price, sales_channel_id FROM transactions_train
