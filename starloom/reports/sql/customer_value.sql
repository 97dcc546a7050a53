SELECT customer_id, country, count(sale_id) AS sales, coalesce(sum(sale_total_price), 0) AS revenue,
    avg(sale_total_price) AS avg_sale, count(DISTINCT sale_date) AS active_days,
    min(sale_date) AS first_sale, max(sale_date) AS last_sale,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM dim_customer LEFT JOIN fact_sales USING (customer_id)
GROUP BY customer_id, country
