-- The stored star after the records were loaded into it.
{{offers}}, {{winning_cells}}, {{stored_cells}},
cells AS (
    FROM (FROM winning_cells UNION ALL BY NAME FROM stored_cells)
    QUALIFY row_number() OVER (PARTITION BY table_name, cells[:key_width] ORDER BY pos NULLS LAST) = 1
)
{{keyed_cells}}
