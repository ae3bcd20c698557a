SELECT read_id(r.payment_id) AS payment_id,
       read_id(r.order_id) AS order_id,
       upper(r.payment_method) AS payment_method,
       payment_amount,
       read_date(r.payment_date) AS payment_date,
       upper(r.payment_status) AS payment_status,
       _loaded_at, _execution_date
FROM raw_payments r
WHERE r.payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY read_id(r.payment_id) ORDER BY _execution_date, _source_file, _row_seq) = 1
