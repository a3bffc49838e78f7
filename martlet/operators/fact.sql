-- Cleaned transactions with exact prices (DuckDB).
SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(38,12)) AS price, sales_channel_id AS channel
FROM transactions_train
