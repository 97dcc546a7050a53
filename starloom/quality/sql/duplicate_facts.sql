SELECT sale_id, min(sale_id) OVER alike AS original_id, count(*) OVER alike AS group_size,
    sale_total_price
FROM fact_sales
WINDOW alike AS (PARTITION BY customer_id, seller_id, product_id, store_name, store_city,
                              sale_date, sale_quantity, sale_total_price)
QUALIFY sale_id <> original_id
