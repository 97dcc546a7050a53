WITH stores AS (
    SELECT store_name, store_city, false AS is_new, 0 AS since FROM dim_store
    UNION ALL
    SELECT store_name, store_city, true, min(arrival_no)
    FROM raw_records ANTI JOIN dim_store USING (store_name, store_city)
    WHERE length(store_name) <= 200 AND length(store_city) <= 100
    GROUP BY store_name, store_city
)
SELECT row_number() OVER (ORDER BY is_new, since, store_name, store_city) AS store_key,
    store_name, store_city, is_new, count(sale_id) AS facts
FROM stores LEFT JOIN fact_sales USING (store_name, store_city)
GROUP BY store_name, store_city, is_new, since
