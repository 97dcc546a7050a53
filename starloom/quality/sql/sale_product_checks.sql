SELECT sale_id, product_id, sale_total_price, price::DECIMAL(38, 2) * sale_quantity AS expected_total,
    coalesce(5 * abs(sale_total_price - expected_total) > abs(expected_total), false) AS total_off,
    coalesce(sale_date < release_date, false) AS before_release,
    coalesce(sale_date > expiry_date, false) AS after_expiry
FROM fact_sales JOIN dim_product USING (product_id)
WHERE total_off OR before_release OR after_expiry
