WITH months AS (
    SELECT seller_id, date_trunc('month', sale_date)::DATE AS month_start, country,
        count(*) AS sales, coalesce(sum(sale_total_price), 0) AS revenue
    FROM fact_sales JOIN dim_seller USING (seller_id) WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY country, month_start ORDER BY revenue DESC) AS country_rank,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY country, month_start), 0) AS country_share
FROM months
