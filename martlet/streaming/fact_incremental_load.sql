-- The fact after the incremental load: every raw row once, t_dat as a date (DuckDB).
SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id, price, sales_channel_id FROM transactions_train
