WITH {{feed_records}}, {{offers}}
SELECT * EXCLUDE pos FROM last_facts
UNION ALL FROM fact_sales ANTI JOIN last_facts USING (sale_id)
