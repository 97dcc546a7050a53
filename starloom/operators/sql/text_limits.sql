-- text_limits: each limited text column, with the field that fills it.
text_limits AS (
    SELECT table_name, column_name, prefix || column_name AS field_name, max_length
    FROM (VALUES
        ('dim_customer', 'customer_', 50, ['postal_code', 'pet_type']),
        ('dim_customer', 'customer_', 100, ['first_name', 'last_name', 'country', 'pet_name', 'pet_breed']),
        ('dim_customer', 'customer_', 200, ['email']),
        ('dim_seller', 'seller_', 50, ['postal_code']),
        ('dim_seller', 'seller_', 100, ['first_name', 'last_name', 'country']),
        ('dim_seller', 'seller_', 200, ['email']),
        ('dim_product', 'product_', 50, ['color', 'size']),
        ('dim_product', 'product_', 100, ['category', 'brand', 'material']),
        ('dim_product', 'product_', 200, ['name']),
        ('dim_product', '', 100, ['supplier_city']),
        ('dim_product', '', 200, ['supplier_name']),
        ('dim_store', '', 50, ['store_phone']),
        ('dim_store', '', 100, ['store_city', 'store_state', 'store_country']),
        ('dim_store', '', 200, ['store_name', 'store_location', 'store_email']),
        ('dim_supplier', '', 50, ['supplier_phone']),
        ('dim_supplier', '', 100, ['supplier_city', 'supplier_country']),
        ('dim_supplier', '', 200, ['supplier_name', 'supplier_contact', 'supplier_email']),
        ('dim_supplier', '', 300, ['supplier_address']),
        ('fact_sales', '', 100, ['store_city']),
        ('fact_sales', '', 200, ['store_name'])
    ) limits(table_name, prefix, max_length, names), unnest(names) listed(column_name)
)
