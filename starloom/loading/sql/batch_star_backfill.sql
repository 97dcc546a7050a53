WITH {{message_records}}, {{offers}}, {{overlong_texts}}, {{loaded_cells}}, {{stored_cells}},
compared AS (
    SELECT coalesce(l.table_name, s.table_name) AS table_name, l.cells AS new, s.cells AS old
    FROM loaded_cells l FULL JOIN stored_cells s
      ON l.table_name = s.table_name AND l.cells[:l.key_width] = s.cells[:s.key_width]
),
tables AS (
    SELECT unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier',
                   'fact_sales']) AS table_name
)
SELECT t.table_name, count(old) AS rows_before,
    (SELECT count(*) FROM records)
        - (SELECT count(*) FROM offered_keys k WHERE k.table_name = t.table_name) AS null_key,
    (SELECT count(*) FROM offered_keys k SEMI JOIN overlong_texts USING (pos, table_name)
     WHERE k.table_name = t.table_name) AS overlong,
    count(new) FILTER (old IS NULL) AS inserted,
    count(new) FILTER (old IS NOT NULL AND new IS DISTINCT FROM old) AS updated,
    count(new) FILTER (new IS NOT DISTINCT FROM old) AS unchanged,
    count(coalesce(new, old)) AS rows_after
FROM tables t LEFT JOIN compared c ON c.table_name = t.table_name
GROUP BY t.table_name
