WITH {{feed_records}}, {{offers}},
changes AS (
    SELECT *, (first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed) AS state
    FROM customer_offers
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY pos)
)
SELECT customer_id, row_number() OVER arrivals AS version_no, pos AS valid_from_no,
    lead(pos) OVER arrivals AS valid_to_no, * EXCLUDE (customer_id, pos, state)
FROM changes
WINDOW arrivals AS (PARTITION BY customer_id ORDER BY pos)
