WITH {{feed_records}}, {{offers}}
SELECT * EXCLUDE pos FROM last_products
UNION ALL FROM dim_product ANTI JOIN last_products USING (product_id)
