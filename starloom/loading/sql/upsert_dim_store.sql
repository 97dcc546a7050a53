WITH {{feed_records}}, {{offers}}
SELECT * EXCLUDE pos FROM last_stores
UNION ALL FROM dim_store ANTI JOIN last_stores USING (store_name, store_city)
