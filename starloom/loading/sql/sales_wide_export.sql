SELECT f.*, c.country AS customer_country, c.pet_type, s.country AS seller_country,
    p.name AS product_name, p.category, p.brand, p.supplier_name, p.supplier_city,
    u.supplier_country, t.store_country,
    coalesce(strftime(f.sale_date, '%Y-%m'), 'unknown') AS sale_month
FROM fact_sales f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_seller s ON s.seller_id = f.seller_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_supplier u ON u.supplier_name = p.supplier_name AND u.supplier_city = p.supplier_city
LEFT JOIN dim_store t ON t.store_name = f.store_name AND t.store_city = f.store_city
