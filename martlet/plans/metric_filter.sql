-- Store-channel days with at least ten items: GMV and items by channel (DuckDB).
-- uses fact
WITH daily AS (
  SELECT t_dat, channel, CAST(ROUND(SUM(price), 2) AS DECIMAL(38,2)) AS gmv_d, COUNT(*) AS items
  FROM fact GROUP BY t_dat, channel
)
SELECT channel, CAST(SUM(gmv_d) AS DOUBLE) AS gmv, CAST(SUM(items) AS BIGINT) AS items
FROM daily WHERE channel IN (2) AND items >= 10 GROUP BY channel
