SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id,
           greatest((SELECT run_date FROM load_span) - last_order_date, 0) AS recency_days,
           total_orders AS frequency,
           coalesce(lifetime_value, 0) AS monetary
    FROM mart_customer_ltv
    WHERE last_order_date IS NOT NULL
)
