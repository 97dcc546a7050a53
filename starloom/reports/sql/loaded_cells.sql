-- loaded_cells: the winning offers of all six tables as lists of text.
{{winning_cells}},
loaded_cells AS (SELECT * EXCLUDE pos FROM winning_cells)
