WITH RECURSIVE {{basket_items}},
subsets AS (
    SELECT basket, [product_id] AS ids FROM items
    UNION ALL
    SELECT basket, ids || [product_id] FROM subsets JOIN items USING (basket) WHERE product_id > ids[-1]
)
SELECT array_to_string(ids, ',') AS products, len(ids)::INT AS set_size, count(*) AS baskets
FROM subsets WHERE len(ids) >= 3 GROUP BY ids HAVING baskets >= 4
