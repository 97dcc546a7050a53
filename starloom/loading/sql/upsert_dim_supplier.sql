WITH {{feed_records}}, {{offers}}
SELECT * EXCLUDE pos FROM last_suppliers
UNION ALL FROM dim_supplier ANTI JOIN last_suppliers USING (supplier_name, supplier_city)
