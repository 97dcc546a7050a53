-- records: all CSV records, numbered by file name and position.
{{csv_rows}},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS number, number AS pos FROM csv_rows
),
{{numbered_records}}
