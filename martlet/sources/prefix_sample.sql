-- With the default size 0 every raw transaction row is kept (DuckDB).
SELECT t_dat, customer_id, article_id, price, sales_channel_id FROM transactions_train
