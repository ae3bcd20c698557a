SELECT * EXCLUDE (_source_file, _row_seq)
FROM cleaned_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY _execution_date, _source_file, _row_seq) = 1
