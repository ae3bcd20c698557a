SELECT * EXCLUDE (_source_file, _row_seq)
FROM cleaned_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY _execution_date, _source_file, _row_seq) = 1
