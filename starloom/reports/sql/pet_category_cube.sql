WITH labelled AS (
    SELECT coalesce(nullif(pet_type, ''), 'unknown') AS pet_type,
        coalesce(nullif(category, ''), 'unknown') AS category,
        coalesce(year(sale_date)::TEXT, 'unknown') AS sale_year, sale_quantity, sale_total_price
    FROM fact_sales LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)
)
SELECT pet_type, category, sale_year, count(*) AS sales,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units, coalesce(sum(sale_total_price), 0) AS revenue
FROM labelled GROUP BY CUBE (pet_type, category, sale_year) HAVING sales > 0
