SELECT customer_id, full_name, email,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::DECIMAL(28, 2) AS lifetime_value,
       divide_to_cents(lifetime_value, total_orders) AS average_order_value,
       last_order_date - first_order_date AS customer_tenure_days
FROM revenue_orders
JOIN stg_customers USING (customer_id)
GROUP BY customer_id, full_name, email
