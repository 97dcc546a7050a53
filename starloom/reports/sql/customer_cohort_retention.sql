WITH aged AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM aged GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, coalesce(sum(sale_total_price), 0) AS revenue
FROM aged JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
