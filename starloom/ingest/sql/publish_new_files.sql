WITH {{csv_rows}},
runs AS (
    SELECT *, CASE WHEN modified_at < '2024-01-08' THEN 1 WHEN modified_at < '2024-01-15' THEN 2
                   WHEN modified_at < '2024-01-22' THEN 3 ELSE 4 END AS run_no
    FROM csv_rows
)
SELECT row_number() OVER (ORDER BY run_no, file_name, record_no) AS sale_id,
    run_no, file_name, record_no,
    cells[list_position(header, 'sale_product_id')] AS sale_product_id,
    cells[list_position(header, 'sale_total_price')] AS sale_total_price
FROM runs
