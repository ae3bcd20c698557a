SELECT order_id, o.product_id, order_date, unit_price,
       price AS list_price,
       v._execution_date AS price_date,
       try_cast(price::DECIMAL(38, 2) - unit_price AS DECIMAL(18, 2)) AS unit_discount
FROM stg_orders o
LEFT JOIN (FROM product_versions WHERE price IS NOT NULL) v
       ON v.product_id = o.product_id AND v._execution_date <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1
