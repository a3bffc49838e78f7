SELECT 4 - grouping(index_group_name) - grouping(index_name) - grouping(section_name) - grouping(department_name) AS level,
       index_group_name AS index_group, index_name, section_name AS section, department_name AS department,
       count(DISTINCT customer_id) AS customers, count(*) AS items,
       (sum(price::VARCHAR::DECIMAL(38,12)) FILTER (NOT isnan(price)))::DOUBLE AS gmv
FROM transactions_train JOIN articles USING (article_id)
GROUP BY ROLLUP (index_group_name, index_name, section_name, department_name)
