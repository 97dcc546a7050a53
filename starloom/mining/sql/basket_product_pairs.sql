WITH {{basket_items}},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS alone FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    a.alone AS baskets_a, b.alone AS baskets_b,
    baskets::DOUBLE * (SELECT max(basket) FROM items) / (a.alone::DOUBLE * b.alone) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.alone, b.alone HAVING baskets >= 3
