WITH {{feed_records}}, {{offers}},
versions AS (
    SELECT customer_id, pos, COLUMNS(* EXCLUDE (customer_id, pos))::TEXT,
        row_number() OVER (PARTITION BY customer_id ORDER BY pos DESC NULLS LAST) AS newest_first
    FROM (FROM customer_offers UNION ALL BY NAME FROM dim_customer)
)
SELECT customer_id, column_name, last_known, pos AS known_arrival_no
FROM (UNPIVOT versions ON COLUMNS(* EXCLUDE (customer_id, pos, newest_first))
      INTO NAME column_name VALUE last_known)
WHERE last_known <> ''
QUALIFY newest_first = min(newest_first) OVER (PARTITION BY customer_id, column_name) AND newest_first > 1
