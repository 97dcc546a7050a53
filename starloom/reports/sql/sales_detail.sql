SELECT sale_id, first_name || ' ' || last_name AS customer, name AS product,
    sale_quantity, sale_total_price, sale_date
FROM fact_sales JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
