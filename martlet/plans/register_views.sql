-- Row count of each registered view: eight tables and two audience datasets (DuckDB).
-- uses table_counts, customer_segment_profile
SELECT table_name AS view_name, row_count FROM table_counts
UNION ALL SELECT 'age_group_spend', COUNT(DISTINCT age_group) FROM customer_segment_profile
UNION ALL SELECT 'member_news_spend', COUNT(DISTINCT audience) FROM customer_segment_profile
