-- typed: records with their numbers and dates converted, null where that fails.
converted AS (
    SELECT pos,
        TRY_CAST(regexp_extract(COLUMNS('_(sale|customer|seller|product)_id$'),
                                '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
        TRY_CAST(regexp_extract(COLUMNS('_(age|quantity|reviews)$'),
                                '^ *([+-]?[0-9]+) *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(COLUMNS('^product_(price|weight)$'),
                                '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(10, 2)),
        TRY_CAST(regexp_extract(COLUMNS('^product_rating$'),
                                '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(3, 1)),
        TRY_CAST(regexp_extract(COLUMNS('^sale_total_price$'),
                                '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(12, 2)),
        try_strptime(regexp_extract(COLUMNS('_date$'), '^\d{1,2}/\d{1,2}/\d{4}$'), '%m/%d/%Y')::DATE
    FROM records
),
typed AS (
    SELECT pos, c.global_sale_id AS sale_id, c.sale_customer_id AS customer_id,
        c.sale_seller_id AS seller_id, c.sale_product_id AS product_id,
        customer_first_name, customer_last_name, c.customer_age, customer_email, customer_country,
        customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed,
        seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code,
        product_name, product_category, c.product_price, c.product_quantity, c.product_weight,
        product_color, product_size, product_brand, product_material, product_description,
        c.product_rating, c.product_reviews, c.product_release_date, c.product_expiry_date,
        supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
        supplier_city, supplier_country,
        store_name, store_location, store_city, store_state, store_country, store_phone, store_email,
        c.sale_date, c.sale_quantity, c.sale_total_price
    FROM records JOIN converted c USING (pos)
)
