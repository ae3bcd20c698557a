SELECT order_id, customer_id, order_date,
       row_number() OVER timeline AS order_number,
       order_date - lag(order_date) OVER timeline AS days_since_previous,
       sum(coalesce(total_amount, 0)) OVER timeline::DECIMAL(28, 2) AS running_value
FROM revenue_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date, order_id)
