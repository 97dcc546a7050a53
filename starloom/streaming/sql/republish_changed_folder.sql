WITH {{csv_rows}},
runs AS (
    SELECT 1 AS run_no, * FROM csv_rows
    UNION ALL SELECT 2, * FROM csv_rows WHERE modified_at >= '2024-01-15'
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY run_no, file_name, record_no) AS pos,
        row_number() OVER (PARTITION BY run_no ORDER BY file_name, record_no) AS number
    FROM runs
),
{{numbered_records}}, {{offers}}
SELECT f.* EXCLUDE pos, run_no FROM last_facts f JOIN numbered n ON n.pos = f.pos
