-- The exact figures that the estimated buyers per period are held to.
SELECT coalesce(nullif(store_country, ''), 'unknown') AS store_country, grain,
    date_trunc(grain, sale_date)::DATE AS period_start, count(*) AS sales,
    count(DISTINCT customer_id) AS buyers
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM fact_sales)
LEFT JOIN dim_store USING (store_name, store_city)
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
