-- <entity>_offers: the rows that each table accepts. last_<entities>: the winner for each key.
{{typed}},
customer_offers AS (
    SELECT pos, customer_id, customer_first_name AS first_name, customer_last_name AS last_name,
        customer_age AS age, customer_email AS email, customer_country AS country,
        customer_postal_code AS postal_code, customer_pet_type AS pet_type,
        customer_pet_name AS pet_name, customer_pet_breed AS pet_breed
    FROM typed
    WHERE customer_id IS NOT NULL
      AND greatest(0, length(email) - 200, length(postal_code) - 50, length(pet_type) - 50,
                   length(first_name) - 100, length(last_name) - 100, length(country) - 100,
                   length(pet_name) - 100, length(pet_breed) - 100) = 0
),
seller_offers AS (
    SELECT pos, seller_id, seller_first_name AS first_name, seller_last_name AS last_name,
        seller_email AS email, seller_country AS country, seller_postal_code AS postal_code
    FROM typed
    WHERE seller_id IS NOT NULL
      AND greatest(0, length(email) - 200, length(postal_code) - 50, length(first_name) - 100,
                   length(last_name) - 100, length(country) - 100) = 0
),
product_offers AS (
    SELECT pos, product_id, product_name AS name, product_category AS category,
        product_price AS price, product_quantity AS quantity, product_weight AS weight,
        product_color AS color, product_size AS size, product_brand AS brand,
        product_material AS material, product_description AS description, product_rating AS rating,
        product_reviews AS reviews, product_release_date AS release_date,
        product_expiry_date AS expiry_date, supplier_name, supplier_city
    FROM typed
    WHERE product_id IS NOT NULL
      AND greatest(0, length(name) - 200, length(supplier_name) - 200, length(color) - 50,
                   length(size) - 50, length(category) - 100, length(brand) - 100,
                   length(material) - 100, length(supplier_city) - 100) = 0
),
store_offers AS (
    SELECT pos, store_name, store_city, store_location, store_state, store_country, store_phone,
        store_email
    FROM typed
    WHERE length(store_name) <= 200 AND length(store_city) <= 100
      AND greatest(0, length(store_location) - 200, length(store_email) - 200,
                   length(store_phone) - 50, length(store_state) - 100,
                   length(store_country) - 100) = 0
),
supplier_offers AS (
    SELECT pos, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone,
        supplier_address, supplier_country
    FROM typed
    WHERE length(supplier_name) <= 200 AND length(supplier_city) <= 100
      AND greatest(0, length(supplier_contact) - 200, length(supplier_email) - 200,
                   length(supplier_phone) - 50, length(supplier_address) - 300,
                   length(supplier_country) - 100) = 0
),
fact_offers AS (
    SELECT pos, sale_id, customer_id, seller_id, product_id, store_name, store_city, sale_date,
        sale_quantity, sale_total_price
    FROM typed
    WHERE sale_id IS NOT NULL AND greatest(0, length(store_name) - 200, length(store_city) - 100) = 0
),
last_customers AS (FROM customer_offers QUALIFY pos = max(pos) OVER (PARTITION BY customer_id)),
last_sellers AS (FROM seller_offers QUALIFY pos = max(pos) OVER (PARTITION BY seller_id)),
last_products AS (FROM product_offers QUALIFY pos = max(pos) OVER (PARTITION BY product_id)),
last_stores AS (FROM store_offers QUALIFY pos = max(pos) OVER (PARTITION BY store_name, store_city)),
last_suppliers AS (
    FROM supplier_offers QUALIFY pos = max(pos) OVER (PARTITION BY supplier_name, supplier_city)
),
last_facts AS (FROM fact_offers QUALIFY pos = max(pos) OVER (PARTITION BY sale_id))
