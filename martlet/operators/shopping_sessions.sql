WITH online AS (
    SELECT *, t_dat - lag(t_dat) OVER (PARTITION BY customer_id ORDER BY t_dat) AS pause
    FROM transactions_train WHERE sales_channel_id = 1),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 30 MINUTES)
              OVER (PARTITION BY customer_id ORDER BY t_dat RANGE UNBOUNDED PRECEDING) AS visit FROM online)
SELECT customer_id, min(t_dat) AS session_start, max(t_dat) AS session_end,
       date_diff('microsecond', min(t_dat), max(t_dat)) / 60e6 AS minutes, count(*) AS items,
       (sum(CAST(price AS DECIMAL(28, 12))) FILTER (NOT isnan(price)))::DOUBLE AS spend
FROM numbered GROUP BY customer_id, visit
