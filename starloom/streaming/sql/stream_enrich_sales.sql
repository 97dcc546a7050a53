WITH {{message_records}}, {{typed}}
SELECT pos AS msg_offset, sale_id, sale_total_price, c.country AS customer_country, p.category,
    p.price AS list_price, s.store_country,
    (c.customer_id IS NULL)::INT + (p.product_id IS NULL)::INT + (s.store_name IS NULL)::INT AS unmatched
FROM typed t
LEFT JOIN dim_customer c ON c.customer_id = t.customer_id
LEFT JOIN dim_product p ON p.product_id = t.product_id
LEFT JOIN dim_store s ON s.store_name = t.store_name AND s.store_city = t.store_city
WHERE sale_id IS NOT NULL
