SELECT sale_id, first_name || ' ' || last_name AS customer, name AS product,
    sale_quantity, sale_total_price, sale_date
FROM last_facts JOIN last_customers USING (customer_id) JOIN last_products USING (product_id)
