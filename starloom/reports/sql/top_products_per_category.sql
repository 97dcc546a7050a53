WITH sold AS (
    SELECT product_id, count(*) AS sales, coalesce(sum(sale_quantity), 0)::BIGINT AS units,
        coalesce(sum(sale_total_price), 0) AS revenue
    FROM fact_sales GROUP BY ALL
)
SELECT product_id, category,
    (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS place,
    name, rating, sales, units, revenue
FROM sold JOIN dim_product USING (product_id)
QUALIFY place <= 10
