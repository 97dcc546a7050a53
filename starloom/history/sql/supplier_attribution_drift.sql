WITH {{feed_records}}, {{offers}},
claims AS (
    SELECT true AS recorded, supplier_name, supplier_city, f.sale_total_price AS total
    FROM last_facts f JOIN typed USING (pos)
    UNION ALL
    SELECT false, supplier_name, supplier_city, sale_total_price
    FROM last_facts JOIN last_products USING (product_id)
)
SELECT supplier_name, supplier_city,
    count(*) FILTER (recorded) AS recorded_sales,
    coalesce(sum(total) FILTER (recorded), 0) AS recorded_revenue,
    count(*) FILTER (NOT recorded) AS credited_sales,
    coalesce(sum(total) FILTER (NOT recorded), 0) AS credited_revenue
FROM claims WHERE supplier_name IS NOT NULL AND supplier_city IS NOT NULL GROUP BY ALL
