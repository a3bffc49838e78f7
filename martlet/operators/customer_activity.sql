-- Distinct purchase months per customer, any channel (DuckDB).
SELECT DISTINCT customer_id, strftime(CAST(t_dat AS DATE), '%Y-%m') AS ym FROM transactions_train
