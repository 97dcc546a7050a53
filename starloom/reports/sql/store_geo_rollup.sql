SELECT (3 - grouping(store_country) - grouping(store_city) - grouping(store_name))::INT AS depth,
    store_country, store_city, store_name, count(*) AS sales,
    coalesce(sum(sale_total_price), 0) AS revenue, count(DISTINCT customer_id) AS customers
FROM fact_sales JOIN dim_store USING (store_name, store_city)
GROUP BY ROLLUP (store_country, store_city, store_name) HAVING sales > 0
