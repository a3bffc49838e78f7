-- GMV and its percentage by channel, top 10 (DuckDB).
-- uses monthly
WITH g AS (
  SELECT channel, CAST(SUM(gmv_d) AS DOUBLE) AS gmv FROM monthly GROUP BY channel
  ORDER BY gmv DESC NULLS LAST, channel ASC NULLS LAST LIMIT 10
)
SELECT channel, gmv, 100.0 * gmv / CAST(SUM(CAST(CAST(gmv AS VARCHAR) AS DECIMAL(38,12))) OVER () AS DOUBLE) AS gmv_pct FROM g
