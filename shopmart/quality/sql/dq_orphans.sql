SELECT *, if(referenced_id IS NULL, 'null', 'unmatched') AS reason
FROM (
    SELECT 'stg_orders', order_id, 'customer_id', customer_id
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_orders', order_id, 'product_id', product_id
    FROM stg_orders ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'stg_payments', payment_id, 'order_id', order_id
    FROM stg_payments ANTI JOIN stg_orders USING (order_id)
) AS broken (table_name, row_id, column_name, referenced_id)
