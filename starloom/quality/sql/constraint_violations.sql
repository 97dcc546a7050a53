WITH {{feed_records}}, {{typed}}, {{overlong_texts}},
null_keys AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('_id$|^(store|supplier)_(name|city)$')) FROM typed
    ) ON COLUMNS(*) INTO NAME column_name VALUE violations
)
SELECT if(column_name = 'sale_id', 'fact_sales', 'dim_' || split_part(column_name, '_', 1)) AS table_name,
    'null_key' AS rule_name, column_name, violations
FROM null_keys
UNION ALL
SELECT table_name, 'overlong', column_name, count(pos)
FROM text_limits LEFT JOIN overlong_texts USING (table_name, column_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'repeated_key', '*', count(key) - count(DISTINCT key)
FROM (SELECT DISTINCT table_name FROM text_limits) LEFT JOIN offered_keys USING (table_name) GROUP BY ALL
