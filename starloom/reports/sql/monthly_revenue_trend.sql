WITH months AS (
    SELECT coalesce(nullif(category, ''), 'unknown') AS category,
        date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sales,
        coalesce(sum(sale_total_price), 0) AS revenue
    FROM fact_sales LEFT JOIN dim_product USING (product_id) WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT m.*,
    sum(e.revenue) FILTER (e.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_month_revenue,
    sum(e.revenue) FILTER (e.month_start = m.month_start - INTERVAL 1 YEAR) AS year_ago_revenue,
    sum(e.revenue) FILTER (year(e.month_start) = year(m.month_start)) AS year_to_date_revenue
FROM months m JOIN months e ON e.category = m.category AND e.month_start <= m.month_start
GROUP BY ALL
