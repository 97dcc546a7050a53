WITH {{message_records}}, {{offers}}, {{loaded_cells}}, {{stored_cells}},
cells AS (
    FROM loaded_cells
    UNION ALL
    FROM stored_cells s ANTI JOIN loaded_cells l
      ON l.table_name = s.table_name AND l.cells[:l.key_width] = s.cells[:s.key_width]
)
{{rows_as_text}}
