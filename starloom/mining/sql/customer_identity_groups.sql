WITH RECURSIVE cleaned AS (
    SELECT customer_id,
        nullif(translate(trim(COLUMNS(['email', 'first_name', 'last_name', 'postal_code']), ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM dim_customer
),
links(a, b) AS (
    SELECT x.customer_id, y.customer_id FROM cleaned x JOIN cleaned y USING (email)
    UNION
    SELECT x.customer_id, y.customer_id
    FROM cleaned x JOIN cleaned y USING (first_name, last_name, postal_code)
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customer
    UNION SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
