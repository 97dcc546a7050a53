WITH sold AS (
    SELECT product_id, count(*) AS facts, sum(sale_total_price) AS total FROM fact_sales GROUP BY ALL
)
SELECT supplier_name, supplier_city, supplier_country, count(product_id) AS products,
    avg(rating) AS avg_rating, coalesce(sum(price::DECIMAL(24, 2) * quantity), 0) AS stock_value,
    coalesce(sum(facts), 0)::BIGINT AS sales, coalesce(sum(total), 0) AS revenue
FROM dim_supplier
LEFT JOIN dim_product USING (supplier_name, supplier_city)
LEFT JOIN sold USING (product_id)
GROUP BY ALL
