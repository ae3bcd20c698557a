SELECT read_id(r.order_id) AS order_id,
       read_id(r.customer_id) AS customer_id,
       read_id(r.product_id) AS product_id,
       quantity, unit_price, total_amount,
       read_date(r.order_date) AS order_date,
       upper(r.order_status) AS order_status,
       shipping_address, _loaded_at, _execution_date
FROM raw_orders r
WHERE r.order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY read_id(r.order_id) ORDER BY _execution_date, _source_file, _row_seq) = 1
