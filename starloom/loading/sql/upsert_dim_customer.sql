WITH {{feed_records}}, {{offers}}
SELECT * EXCLUDE pos FROM last_customers
UNION ALL FROM dim_customer ANTI JOIN last_customers USING (customer_id)
