-- Customers per pair of segments from one month end to the next (DuckDB).
-- uses segment_history
WITH dates AS (
  SELECT as_of, LAG(as_of) OVER (ORDER BY as_of) AS from_date FROM (SELECT DISTINCT as_of FROM segment_history)
), moves AS (
  SELECT from_date, h.as_of AS to_date, COALESCE(p.segment, 'new') AS from_segment, h.segment AS to_segment,
         COUNT(*) AS customers
  FROM segment_history h JOIN dates d ON d.as_of = h.as_of AND from_date IS NOT NULL
  LEFT JOIN segment_history p ON p.as_of = from_date AND p.customer_id IS NOT DISTINCT FROM h.customer_id
  GROUP BY ALL
), sized AS (
  SELECT *, CAST(SUM(customers) OVER (PARTITION BY to_date, from_segment) AS BIGINT) AS n FROM moves
)
SELECT from_date, to_date, from_segment, to_segment, customers,
       CAST((20000 * customers + n) // (2 * n) AS DOUBLE) / 100 AS share
FROM sized
