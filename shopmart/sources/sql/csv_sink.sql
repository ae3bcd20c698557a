-- A round trip through CSV changes nothing, except that empty text becomes null.
SELECT _execution_date AS execution_date,
       nullif(order_id, '') AS order_id,
       nullif(customer_id, '') AS customer_id,
       nullif(product_id, '') AS product_id,
       quantity, unit_price, total_amount,
       nullif(order_date, '') AS order_date,
       nullif(order_status, '') AS order_status,
       nullif(shipping_address, '') AS shipping_address
FROM raw_orders
