-- invalid_values: each text of a number or date field that did not convert.
texts AS (
    UNPIVOT (SELECT pos, COLUMNS('_(id|age|quantity|reviews|price|weight|rating|date)$') FROM records)
    ON COLUMNS(* EXCLUDE pos) INTO NAME field_name VALUE raw_value
),
successes AS (
    UNPIVOT (SELECT pos, COLUMNS(* EXCLUDE pos)::TEXT FROM converted)
    ON COLUMNS(* EXCLUDE pos) INTO NAME field_name VALUE converted_value
),
invalid_values AS (
    SELECT *,
        CASE WHEN field_name LIKE '%id' THEN 'bigint'
             WHEN field_name LIKE '%date' THEN 'date'
             WHEN field_name IN ('product_price', 'product_weight') THEN 'decimal(10,2)'
             WHEN field_name = 'product_rating' THEN 'decimal(3,1)'
             WHEN field_name = 'sale_total_price' THEN 'decimal(12,2)'
             ELSE 'int' END AS target_type,
        CASE WHEN target_type LIKE '%int' AND regexp_full_match(raw_value, ' *[+-]?\d+ *')
               OR target_type LIKE 'decimal%'
                  AND regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN 'out_of_range' ELSE 'malformed' END AS reason
    FROM texts ANTI JOIN successes USING (pos, field_name)
    WHERE raw_value <> '' OR field_name = 'global_sale_id'
)
