SELECT * FROM stg_orders_minimal WHERE order_status IN ('COMPLETED', 'DELIVERED', 'SHIPPED')
