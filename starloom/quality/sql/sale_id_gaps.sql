SELECT lag(sale_id) OVER (ORDER BY sale_id) + 1 AS gap_start, sale_id - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_ids
FROM fact_sales QUALIFY missing_ids > 0
