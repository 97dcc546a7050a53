-- offered_keys: each complete key that a record offers. overlong_texts: each text over a limit.
{{text_limits}},
offered_keys AS (
    UNPIVOT (
        SELECT pos, customer_id::TEXT AS dim_customer, seller_id::TEXT AS dim_seller,
            product_id::TEXT AS dim_product, sale_id::TEXT AS fact_sales,
            hex(store_name) || '/' || hex(store_city) AS dim_store,
            hex(supplier_name) || '/' || hex(supplier_city) AS dim_supplier
        FROM typed
    ) ON COLUMNS(* EXCLUDE pos) INTO NAME table_name VALUE key
),
overlong_texts AS (
    FROM (
        UNPIVOT (SELECT pos, COLUMNS('^(customer|seller|product|store|supplier)_') FROM records)
        ON COLUMNS(* EXCLUDE pos) INTO NAME field_name VALUE raw_value
    ) JOIN text_limits USING (field_name)
    WHERE length(raw_value) > max_length
)
