WITH earning AS (
    SELECT product_id, sum(sale_total_price) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id) GROUP BY ALL HAVING revenue > 0
)
SELECT product_id, revenue, row_number() OVER best_first AS place,
    sum(revenue) OVER best_first AS cumulative_revenue,
    CASE WHEN (cumulative_revenue - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
         WHEN (cumulative_revenue - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
         ELSE 'C' END AS abc_class
FROM earning
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
