-- The values among which each estimated quantile must have about the right position.
SELECT coalesce(nullif(category, ''), 'unknown') AS category,
    list(sale_total_price ORDER BY sale_total_price) AS totals
FROM fact_sales LEFT JOIN dim_product USING (product_id)
WHERE sale_total_price IS NOT NULL
GROUP BY ALL
