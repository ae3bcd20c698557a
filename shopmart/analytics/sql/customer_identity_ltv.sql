SELECT *, divide_to_cents(lifetime_value, total_orders) AS average_order_value
FROM (
    SELECT cluster_id, cluster_size AS accounts,
           count(*) AS buying_accounts,
           min(first_order_date) AS first_order_date,
           max(last_order_date) AS last_order_date,
           sum(total_orders)::BIGINT AS total_orders,
           sum(lifetime_value)::DECIMAL(28, 2) AS lifetime_value
    FROM mart_customer_ltv
    JOIN customer_identity_clusters USING (customer_id)
    GROUP BY cluster_id, cluster_size
)
