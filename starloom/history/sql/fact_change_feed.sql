WITH {{feed_records}}, {{offers}},
versions AS (
    SELECT sale_id, pos, struct_pack(*COLUMNS(* EXCLUDE (sale_id, pos))) AS new
    FROM (FROM fact_offers UNION ALL BY NAME FROM fact_sales)
),
paired AS (SELECT *, lag(new) OVER (PARTITION BY sale_id ORDER BY pos NULLS FIRST) AS old FROM versions)
SELECT pos AS arrival_no, sale_id, if(old IS NULL, 'insert', 'update') AS change_type,
    coalesce(new.sale_quantity, 0)::BIGINT - coalesce(old.sale_quantity, 0) AS quantity_delta,
    (coalesce(new.sale_total_price, 0) - coalesce(old.sale_total_price, 0))::DECIMAL(38, 2) AS revenue_delta
FROM paired WHERE pos IS NOT NULL AND new IS DISTINCT FROM old
