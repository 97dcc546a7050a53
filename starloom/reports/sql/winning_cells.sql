-- winning_cells: the winning offers of all six tables as lists of text, with their pos.
winning_cells(table_name, key_width, cells, pos) AS (
    SELECT 'dim_customer', 1, [UNPACK(COLUMNS(* EXCLUDE pos)::TEXT)], pos FROM last_customers
    UNION ALL SELECT 'dim_seller', 1, [UNPACK(COLUMNS(* EXCLUDE pos)::TEXT)], pos FROM last_sellers
    UNION ALL SELECT 'dim_product', 1, [UNPACK(COLUMNS(* EXCLUDE pos)::TEXT)], pos FROM last_products
    UNION ALL SELECT 'dim_store', 2, [UNPACK(COLUMNS(* EXCLUDE pos)::TEXT)], pos FROM last_stores
    UNION ALL SELECT 'dim_supplier', 2, [UNPACK(COLUMNS(* EXCLUDE pos)::TEXT)], pos FROM last_suppliers
    UNION ALL SELECT 'fact_sales', 1, [UNPACK(COLUMNS(* EXCLUDE pos)::TEXT)], pos FROM last_facts
)
