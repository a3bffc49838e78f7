-- Segment and spend of every customer at each month end since their first purchase (DuckDB).
-- uses fact
WITH dates AS (
  SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2018-09-01', TIMESTAMP '2020-08-01', INTERVAL 1 MONTH) t(m)
  UNION ALL SELECT DATE '2020-09-22'
), base AS (
  SELECT as_of, customer_id, CAST(as_of - MAX(t_dat) AS DOUBLE) AS r, CAST(COUNT(*) AS DOUBLE) AS f,
         CAST(ROUND(SUM(price), 2) AS DOUBLE) AS m
  FROM fact JOIN dates ON t_dat <= as_of GROUP BY as_of, customer_id
), cuts AS (
  SELECT as_of, quantile_cont(r, [0.25, 0.5, 0.75]) AS rq, quantile_cont(f, [0.25, 0.5, 0.75]) AS fq,
         quantile_cont(m, [0.25, 0.5, 0.75]) AS mq
  FROM base GROUP BY as_of
), scored AS (
  SELECT as_of, customer_id, m, len(list_filter(rq, lambda q: r <= q)) + 1
         + 4 - len(list_filter(fq, lambda q: f <= q)) + 4 - COALESCE(len(list_filter(mq, lambda q: m <= q)), 0) AS total
  FROM base JOIN cuts USING (as_of)
)
SELECT as_of, customer_id, m AS monetary,
       CASE WHEN total <= 4 THEN 'at_risk' WHEN total <= 7 THEN 'regular' WHEN total <= 10 THEN 'potential'
            ELSE 'high_value' END AS segment
FROM scored
