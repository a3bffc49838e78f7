-- The 15-column article dimension as text (DuckDB).
SELECT article_id, CAST(product_code AS VARCHAR) AS product_code, prod_name, product_type_name,
       product_group_name, graphical_appearance_name, colour_group_name, perceived_colour_value_name,
       perceived_colour_master_name, department_name, index_name, index_group_name, section_name,
       garment_group_name, COALESCE(detail_desc, '') AS detail_desc
FROM articles
