{{sales_detail}}
ORDER BY sale_id LIMIT 10
