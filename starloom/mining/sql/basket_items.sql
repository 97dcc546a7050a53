-- items: the distinct products of each numbered basket.
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_name, store_city, sale_date) AS basket,
        product_id
    FROM fact_sales
    WHERE COLUMNS(['customer_id', 'store_name', 'store_city', 'sale_date', 'product_id']) IS NOT NULL
)
