SELECT order_date AS date, total_orders AS orders, total_quantity AS quantity,
       total_revenue AS revenue, average_order_value AS aov
FROM mart_revenue_daily
ORDER BY date DESC NULLS LAST
LIMIT 30
