WITH day AS (SELECT DISTINCT customer_id, t_dat::DATE AS d FROM transactions_train WHERE t_dat::DATE <= DATE '2020-09-22'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d) AS k FROM day),
waits AS (SELECT min(d) AS first, max(d) FILTER (k = 2) AS second FROM ranked WHERE k <= 2 GROUP BY customer_id),
days AS (SELECT strftime(first, '%Y-%m') AS cohort_ym, second IS NOT NULL AS back,
                date_diff('day', first, coalesce(second, DATE '2020-09-22')) AS days FROM waits),
steps AS (SELECT a.cohort_ym, a.days, (SELECT count(*) FROM days b WHERE b.cohort_ym = a.cohort_ym AND b.days >= a.days) AS at_risk,
                 count(*) AS returned FROM days a WHERE back GROUP BY ALL)
SELECT cohort_ym, days::INTEGER AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY cohort_ym ORDER BY days) AS survival
FROM steps
