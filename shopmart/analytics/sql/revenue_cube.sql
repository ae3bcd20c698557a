SELECT grouping(order_month, country, category)::INTEGER AS totalled,
       order_month, country, category,
       count(*) AS orders,
       count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS quantity,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM revenue_orders)
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN stg_products USING (product_id)
GROUP BY CUBE (order_month, country, category)
HAVING count(*) > 0
