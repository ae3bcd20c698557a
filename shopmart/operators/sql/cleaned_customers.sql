-- Every raw customer that has a key, typed and cleaned but not yet deduplicated.
SELECT read_id(r.customer_id) AS customer_id,
       trim(r.first_name, ' ') AS first_name,
       trim(r.last_name, ' ') AS last_name,
       trim(r.first_name, ' ') || ' ' || trim(r.last_name, ' ') AS full_name,
       lower(trim(r.email, ' ')) AS email,
       phone, address, city,
       upper(trim(coalesce(r.country, 'UNKNOWN'), ' ')) AS country,
       read_date(r.created_at) AS created_at,
       _loaded_at, _execution_date, _source_file, _row_seq
FROM raw_customers r
WHERE r.customer_id IS NOT NULL
