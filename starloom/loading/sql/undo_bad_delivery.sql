WITH earlier AS (WITH {{feed_records}}, {{loaded_over_stored}}),
later AS (
    WITH records AS (
        SELECT DISTINCT arrival_no AS pos, * EXCLUDE (arrival_no) FROM raw_records WHERE sent_at::DATE <> '2024-01-23'
    ),
    {{loaded_over_stored}}
)
SELECT table_name, key_1, key_2, later.row_text,
    if(later.cells IS NULL, 'removed', 'restored') AS change_type, later.pos AS arrival_no
FROM earlier LEFT JOIN later USING (table_name, key_1, key_2)
WHERE earlier.cells IS DISTINCT FROM later.cells
