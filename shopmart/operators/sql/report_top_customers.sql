SELECT customer_id AS id, full_name AS name, email, total_orders AS orders,
       lifetime_value AS ltv, average_order_value AS aov
FROM mart_customer_ltv
ORDER BY ltv DESC NULLS LAST, id
LIMIT 10
