WITH dated AS (
    SELECT customer_id, order_date, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM revenue_orders
    SEMI JOIN stg_customers USING (customer_id)
    WHERE order_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
           AS value_per_customer
FROM dated
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
