WITH RECURSIVE places(table_name, name, city) AS (
    SELECT 'dim_store', store_name, store_city FROM dim_store
    UNION ALL SELECT 'dim_supplier', supplier_name, supplier_city FROM dim_supplier
),
cleaned AS (
    SELECT *, row_number() OVER (ORDER BY table_name, name, city) AS id,
        regexp_replace(translate(trim(COLUMNS('^(name|city)$'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g') AS 'clean_\1'
    FROM places
),
-- The longer name, less one character, is the other name or that name less the same position.
close_names AS (
    SELECT x.id AS a, y.id AS b
    FROM cleaned x JOIN cleaned y USING (table_name, clean_city)
    WHERE y.clean_name <> '' AND list_bool_or([
        x.clean_name[:i] || x.clean_name[i + 2:]
            IN (y.clean_name, y.clean_name[:i] || y.clean_name[i + 2:])
        FOR i IN range(length(x.clean_name))
    ])
),
links AS (SELECT a, b FROM close_names UNION SELECT b, a FROM close_names),
reached(id, other) AS (
    SELECT id, id FROM cleaned UNION SELECT id, b FROM reached JOIN links ON a = other
),
groups AS (SELECT id, min(other) AS first_id, count(*) AS group_size FROM reached GROUP BY ALL)
SELECT p.table_name, p.name, p.city, f.name AS group_name, f.city AS group_city, group_size
FROM cleaned p JOIN groups USING (id) JOIN cleaned f ON f.id = first_id
