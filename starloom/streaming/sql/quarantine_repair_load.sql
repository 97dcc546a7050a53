WITH received AS (WITH {{message_records}} FROM records),
repaired AS (
    SELECT pos, product_description, COLUMNS('_(id|age|quantity|reviews)$'),
        left(COLUMNS('_(postal_code|pet_type|color|size|phone)$'), 50),
        left(COLUMNS('_(first_name|last_name|country|pet_name|pet_breed|brand|material|city|state)$|^product_category$'), 100),
        left(COLUMNS('_(email|location|contact)$|^(product|store|supplier)_name$'), 200),
        left(COLUMNS('^supplier_address$'), 300),
        regexp_replace(regexp_replace(COLUMNS('_(price|weight|rating)$'), '^\$', ''), ',(\d\d)$', '.\1'),
        regexp_replace(COLUMNS('_date$'), '^(\d{4})-(\d\d)-(\d\d)$', '\2/\3/\1')
    FROM received
),
earlier AS (
    WITH records AS (FROM received), {{offers}}, {{winning_cells}}, cells AS (FROM winning_cells) {{keyed_cells}}
),
later AS (
    WITH records AS (FROM repaired), {{offers}}, {{winning_cells}}, cells AS (FROM winning_cells) {{keyed_cells}}
)
SELECT table_name, key_1, key_2, later.row_text,
    if(earlier.cells IS NULL, 'insert', 'update') AS change_type, later.pos AS msg_offset
FROM later LEFT JOIN earlier USING (table_name, key_1, key_2)
WHERE earlier.cells IS DISTINCT FROM later.cells
