-- record_fields: the names of the 51 fields, numbered in record order.
record_fields AS (
    SELECT column_name AS field_name, row_number() OVER () AS field_no
    FROM (DESCRIBE SELECT * EXCLUDE (arrival_no, sent_at) FROM raw_records)
)
