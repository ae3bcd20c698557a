-- Every raw order that has a key, typed and cleaned but not yet deduplicated.
SELECT read_id(r.order_id) AS order_id,
       read_id(r.customer_id) AS customer_id,
       read_id(r.product_id) AS product_id,
       coalesce(r.quantity, 1) AS quantity,
       coalesce(r.unit_price, 0) AS unit_price,
       coalesce(r.total_amount,
                try_cast(r.quantity * r.unit_price::DECIMAL(38, 2) AS DECIMAL(18, 2)))
           AS total_amount,
       read_date(r.order_date) AS order_date,
       upper(trim(coalesce(r.order_status, 'UNKNOWN'), ' ')) AS order_status,
       trim(r.shipping_address, ' ') AS shipping_address,
       _loaded_at, _execution_date, _source_file, _row_seq
FROM raw_orders r
WHERE r.order_id IS NOT NULL
