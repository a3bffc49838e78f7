-- Row count of each of the eight warehouse tables (DuckDB).
-- uses table_counts
FROM table_counts
