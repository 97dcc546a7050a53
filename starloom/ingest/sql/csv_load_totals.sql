WITH {{csv_rows}}
SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_no, len(lines[2:]) AS records,
    (sum(len(lines[2:])) OVER (ORDER BY file_name))::BIGINT AS running_total
FROM files
