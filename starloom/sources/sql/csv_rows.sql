-- files: the files that are published. csv_rows: their records, each beside its header.
files AS (
    SELECT file_path AS file_name, modified_at, file_text,
        [
            [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)]
            FOR line IN regexp_extract_all(
                regexp_replace(file_text, '\r\n?', chr(10), 'g'), '(?:"[^"]*"|[^"\n])+')
        ] AS lines
    FROM csv_files
    WHERE regexp_full_match(file_path, 'MOCK_DATA[^/]*\.csv')
),
csv_rows AS (
    SELECT file_name, modified_at, lines[1] AS header, unnest(lines[2:]) AS cells,
        generate_subscripts(lines[2:], 1) AS record_no
    FROM files
)
