WITH {{feed_records}}, {{offers}},
cutoffs AS (SELECT unnest(['2024-01-08', '2024-01-15', '2024-01-22', '2024-01-29'])::DATE AS cutoff),
versions AS (
    SELECT o.*, sent_at FROM product_offers o JOIN records r ON r.pos = o.pos
    UNION ALL BY NAME FROM dim_product
)
SELECT cutoff, product_id, pos AS arrival_no, price, quantity, supplier_name, supplier_city
FROM cutoffs JOIN versions ON pos IS NULL OR sent_at < cutoff
QUALIFY row_number() OVER (PARTITION BY cutoff, product_id ORDER BY pos DESC NULLS LAST) = 1
