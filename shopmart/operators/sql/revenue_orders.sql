SELECT * EXCLUDE (shipping_address, _loaded_at)
FROM stg_orders
WHERE order_status IN ('COMPLETED', 'DELIVERED', 'SHIPPED', 'PAID')
