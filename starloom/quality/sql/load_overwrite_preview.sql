WITH {{message_records}}, {{offers}}, {{loaded_cells}}, {{stored_cells}}, {{text_limits}},
pairs AS (
    SELECT l.table_name, generate_subscripts(l.cells, 1) AS ordinal_position, true AS paired,
        unnest(l.cells) AS new, unnest(s.cells) AS old
    FROM loaded_cells l JOIN stored_cells s
      ON l.table_name = s.table_name AND l.cells[:l.key_width] = s.cells[:s.key_width]
)
SELECT table_name, column_name, count(paired) AS replaced_rows,
    count(new) FILTER (old IS NULL) AS filled, count(old) FILTER (new IS NULL) AS erased,
    count(*) FILTER (old <> new) AS changed
FROM information_schema.columns LEFT JOIN pairs USING (table_name, ordinal_position)
WHERE table_name IN (SELECT table_name FROM text_limits)
  AND ordinal_position > if(table_name IN ('dim_store', 'dim_supplier'), 2, 1)
GROUP BY ALL
