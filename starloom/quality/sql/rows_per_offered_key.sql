-- The exact number of feed rows, copies included, that offer each key. The estimates are held to it.
WITH records AS (SELECT row_number() OVER (ORDER BY arrival_no) AS pos, * FROM raw_records), {{typed}},
keys(table_name, key_1, key_2) AS (
    SELECT 'dim_customer', customer_id::TEXT, '' FROM typed
    UNION ALL SELECT 'dim_seller', seller_id::TEXT, '' FROM typed
    UNION ALL SELECT 'dim_product', product_id::TEXT, '' FROM typed
    UNION ALL SELECT 'dim_store', store_name, store_city FROM typed
    UNION ALL SELECT 'dim_supplier', supplier_name, supplier_city FROM typed
    UNION ALL SELECT 'fact_sales', sale_id::TEXT, '' FROM typed
)
SELECT *, count(*) AS row_count FROM keys WHERE key_1 || key_2 IS NOT NULL GROUP BY ALL
