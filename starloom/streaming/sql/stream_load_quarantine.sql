WITH {{message_records}}, {{typed}}, {{invalid_values}}, {{overlong_texts}}, {{record_fields}}
SELECT pos AS msg_offset, field_name, raw_value, reason, NULL AS table_name FROM invalid_values
UNION ALL
SELECT pos, field_name, raw_value, 'overlong', table_name
FROM overlong_texts SEMI JOIN offered_keys USING (pos, table_name) JOIN record_fields USING (field_name)
QUALIFY field_no = min(field_no) OVER (PARTITION BY pos, table_name)
