WITH {{star_references}},
uses AS (SELECT *, count(*) AS n FROM refs GROUP BY ALL),
paired AS (
    SELECT table_name, key_1 || key_2 IS NOT NULL AS complete, n, coalesce(known, false) AS known
    FROM uses FULL JOIN (SELECT *, true AS known FROM members) USING (table_name, key_1, key_2)
),
tables AS (
    SELECT unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier']) AS table_name
)
SELECT table_name, coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_keys,
    coalesce(sum(n) FILTER (known), 0)::BIGINT AS matched,
    coalesce(sum(n) FILTER (complete AND NOT known), 0)::BIGINT AS orphans,
    count(*) FILTER (complete AND NOT known) AS missing_keys,
    count(*) FILTER (known AND n IS NULL) AS unused_members
FROM tables LEFT JOIN paired USING (table_name) GROUP BY ALL
