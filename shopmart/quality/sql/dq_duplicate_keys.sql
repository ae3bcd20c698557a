SELECT table_name, read_id(spelling) AS key_id,
       count(*) AS copies,
       count(DISTINCT spelling) AS spellings,
       count(DISTINCT content) AS versions,
       min(_execution_date) AS first_execution_date,
       max(_execution_date) AS last_execution_date
FROM (
    SELECT 'raw_orders', order_id, _execution_date,
           [customer_id, product_id, quantity::VARCHAR, unit_price::VARCHAR, total_amount::VARCHAR,
            order_date, order_status, shipping_address]
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', customer_id, _execution_date,
           [first_name, last_name, email, phone, address, city, country, created_at]
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', product_id, _execution_date,
           [product_name, category, subcategory, price::VARCHAR, cost::VARCHAR,
            stock_quantity::VARCHAR, supplier]
    FROM raw_products
    UNION ALL
    SELECT 'raw_payments', payment_id, _execution_date,
           [order_id, payment_method, payment_amount::VARCHAR, payment_date, payment_status]
    FROM raw_payments
) AS delivered (table_name, spelling, _execution_date, content)
WHERE spelling IS NOT NULL
GROUP BY table_name, key_id
HAVING copies > 1
