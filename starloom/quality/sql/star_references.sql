-- refs: every reference to a dimension, as text. members: every key that a dimension has.
{{stored_cells}},
refs(table_name, key_1, key_2) AS (
    SELECT 'dim_customer', customer_id::TEXT, '' FROM fact_sales
    UNION ALL SELECT 'dim_seller', seller_id::TEXT, '' FROM fact_sales
    UNION ALL SELECT 'dim_product', product_id::TEXT, '' FROM fact_sales
    UNION ALL SELECT 'dim_store', store_name, store_city FROM fact_sales
    UNION ALL SELECT 'dim_supplier', supplier_name, supplier_city FROM dim_product
),
members AS (
    SELECT table_name, cells[1] AS key_1, if(key_width = 2, cells[2], '') AS key_2
    FROM stored_cells WHERE table_name <> 'fact_sales'
)
