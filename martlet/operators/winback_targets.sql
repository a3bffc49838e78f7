-- Customers at risk on 2020-09-22 with the best segment they ever had (DuckDB).
-- uses segment_history
WITH ranked AS (
  SELECT *, list_position(['at_risk', 'regular', 'potential', 'high_value'], segment) AS place FROM segment_history
), peaks AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY place DESC, as_of DESC) AS n FROM ranked
)
SELECT p.customer_id, p.segment AS peak_segment, p.as_of AS last_held, h.monetary
FROM peaks p JOIN segment_history h ON h.customer_id IS NOT DISTINCT FROM p.customer_id
WHERE n = 1 AND h.as_of = DATE '2020-09-22' AND h.segment = 'at_risk'
