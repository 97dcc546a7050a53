WITH {{feed_records}}, {{offers}}
SELECT * EXCLUDE pos FROM last_sellers
UNION ALL FROM dim_seller ANTI JOIN last_sellers USING (seller_id)
