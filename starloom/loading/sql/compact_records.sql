WITH {{feed_records}}, {{offers}},
flagged AS (
    SELECT pos AS arrival_no,
        pos IN (SELECT pos FROM last_customers) AS wins_customer,
        pos IN (SELECT pos FROM last_sellers) AS wins_seller,
        pos IN (SELECT pos FROM last_products) AS wins_product,
        pos IN (SELECT pos FROM last_stores) AS wins_store,
        pos IN (SELECT pos FROM last_suppliers) AS wins_supplier,
        pos IN (SELECT pos FROM last_facts) AS wins_fact
    FROM records
)
FROM flagged
WHERE wins_customer OR wins_seller OR wins_product OR wins_store OR wins_supplier OR wins_fact
