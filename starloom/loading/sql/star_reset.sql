WITH {{text_limits}}, {{stored_cells}}
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
    replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    max_length,
    ordinal_position <= if(table_name IN ('dim_store', 'dim_supplier'), 2, 1) AS is_key,
    (SELECT count(*) FROM stored_cells s WHERE s.table_name = c.table_name) AS rows_before,
    0::BIGINT AS rows_after
FROM information_schema.columns c LEFT JOIN text_limits USING (table_name, column_name)
WHERE table_name IN (SELECT table_name FROM text_limits)
