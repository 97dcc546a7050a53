WITH {{csv_rows}}
SELECT row_number() OVER (ORDER BY file_name, record_no) AS sale_id, file_name, record_no,
    (len(cells) - len(header))::INT AS surplus_cells
FROM csv_rows
