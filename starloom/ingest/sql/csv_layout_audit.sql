WITH {{csv_rows}}, {{record_fields}},
headed AS (
    SELECT *, coalesce(lines[1], []) AS header,
        (SELECT list(field_name ORDER BY field_no) FROM record_fields WHERE field_no <= 50) AS expected
    FROM files
)
SELECT file_name,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN header]), ','), '')
        AS missing_fields,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN header IF n NOT IN expected])), ','), '')
        AS unknown_fields,
    [n FOR n IN header IF n IN expected] <> [n FOR n IN expected IF n IN header] AS reordered,
    len([line FOR line IN lines IF len(line) < len(header)]) AS short_records,
    len([line FOR line IN lines IF len(line) > len(header)]) AS long_records,
    nullif(min(file_name) OVER (PARTITION BY file_text), file_name) AS copy_of
FROM headed
