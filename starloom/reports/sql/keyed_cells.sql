-- The text form of cells(table_name, key_width, cells, pos), beside the cells themselves.
SELECT table_name, cells[1] AS key_1, if(key_width = 2, cells[2], '') AS key_2,
    array_to_string([coalesce(cell, '<null>') FOR cell IN cells], '|') AS row_text, cells, pos
FROM cells
