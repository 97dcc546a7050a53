WITH {{feed_records}}, {{typed}}
SELECT sale_id, count(*) AS deliveries,
    count(DISTINCT (customer_id, seller_id, product_id)) AS different_sales,
    min(pos) AS first_arrival_no, max(pos) AS last_arrival_no
FROM typed WHERE sale_id IS NOT NULL GROUP BY ALL HAVING different_sales > 1
