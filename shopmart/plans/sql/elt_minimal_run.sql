SELECT 'mart_revenue_daily' AS mart, coalesce(order_date::VARCHAR, 'none') AS item,
       total_orders AS orders, total_quantity AS quantity, total_revenue AS revenue
FROM mart_revenue_daily_minimal
UNION ALL
SELECT 'mart_top_products', product_id::VARCHAR, order_count, total_quantity, total_revenue
FROM mart_top_products_minimal
UNION ALL
SELECT 'mart_customer_ltv', customer_id::VARCHAR, total_orders, total_quantity, lifetime_value
FROM mart_customer_ltv_minimal
