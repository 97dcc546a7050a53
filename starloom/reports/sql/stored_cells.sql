-- stored_cells: the rows of all six stored tables as lists of text.
stored_cells(table_name, key_width, cells) AS (
    SELECT 'dim_customer', 1, [UNPACK(COLUMNS(*)::TEXT)] FROM dim_customer
    UNION ALL SELECT 'dim_seller', 1, [UNPACK(COLUMNS(*)::TEXT)] FROM dim_seller
    UNION ALL SELECT 'dim_product', 1, [UNPACK(COLUMNS(*)::TEXT)] FROM dim_product
    UNION ALL SELECT 'dim_store', 2, [UNPACK(COLUMNS(*)::TEXT)] FROM dim_store
    UNION ALL SELECT 'dim_supplier', 2, [UNPACK(COLUMNS(*)::TEXT)] FROM dim_supplier
    UNION ALL SELECT 'fact_sales', 1, [UNPACK(COLUMNS(*)::TEXT)] FROM fact_sales
)
