SELECT order_id, customer_id, product_id, order_date, order_status, quantity, total_amount,
       product_name, category, margin, full_name, email, country
FROM stg_orders
JOIN stg_products USING (product_id)
JOIN stg_customers USING (customer_id)
