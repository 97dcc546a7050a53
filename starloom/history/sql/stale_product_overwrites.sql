WITH {{feed_records}}, {{offers}},
dated AS (SELECT o.product_id, pos, sale_date, price FROM product_offers o JOIN typed USING (pos)),
winners AS (FROM dated QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos DESC) = 1),
newest AS (
    FROM dated WHERE sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date DESC, pos DESC) = 1
)
SELECT product_id, w.pos AS winner_arrival_no, w.sale_date AS winner_sale_date, w.price AS winner_price,
    n.pos AS newest_arrival_no, n.sale_date AS newest_sale_date, n.price AS newest_price
FROM winners w JOIN newest n USING (product_id) WHERE w.sale_date < n.sale_date
