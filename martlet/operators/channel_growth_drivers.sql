-- Growth of GMV, customers, orders per customer and spend per order between two years (DuckDB).
-- uses fact
WITH years AS (
  SELECT channel, t_dat >= DATE '2019-09-01' AS now, CAST(SUM(price) AS DOUBLE) AS gmv,
         COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT (customer_id, t_dat)) AS orders
  FROM fact WHERE t_dat BETWEEN DATE '2018-09-01' AND DATE '2020-08-31' GROUP BY ALL
)
SELECT channel, ROUND(100 * (c.gmv - b.gmv) / NULLIF(b.gmv, 0), 2) AS gmv_growth,
       ROUND(100.0 * (c.customers - b.customers) / b.customers, 2) AS customers_growth,
       ROUND(100 * ((c.orders / c.customers) / (b.orders / b.customers) - 1), 2) AS orders_per_customer_growth,
       ROUND(100 * ((c.gmv / c.orders) / NULLIF(b.gmv / b.orders, 0) - 1), 2) AS spend_per_order_growth
FROM (SELECT DISTINCT channel FROM years)
LEFT JOIN (FROM years WHERE NOT now) b USING (channel) LEFT JOIN (FROM years WHERE now) c USING (channel)
