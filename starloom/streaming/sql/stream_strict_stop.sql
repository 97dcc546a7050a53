WITH {{message_records}}, {{typed}}, {{invalid_values}}, {{overlong_texts}}, {{record_fields}},
blockers AS (
    SELECT pos, field_name, raw_value, 'invalid' AS reason FROM invalid_values
    UNION ALL
    SELECT pos, field_name, raw_value, 'overlong'
    FROM overlong_texts SEMI JOIN offered_keys USING (pos, table_name)
),
stop AS (FROM blockers JOIN record_fields USING (field_name) ORDER BY pos, field_no LIMIT 1)
SELECT (SELECT pos FROM stop) AS stop_offset, (SELECT field_name FROM stop) AS field_name,
    (SELECT raw_value FROM stop) AS raw_value, (SELECT reason FROM stop) AS reason,
    count(*) AS messages_loaded, count(DISTINCT sale_id) AS facts_stored
FROM typed WHERE coalesce(pos < (SELECT pos FROM stop), true)
