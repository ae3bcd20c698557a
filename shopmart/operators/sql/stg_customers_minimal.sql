SELECT read_id(r.customer_id) AS customer_id,
       first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       lower(r.email) AS email,
       phone, address, city,
       upper(r.country) AS country,
       read_date(r.created_at) AS created_at,
       _loaded_at, _execution_date
FROM raw_customers r
WHERE r.customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY read_id(r.customer_id) ORDER BY _execution_date, _source_file, _row_seq) = 1
