WITH daily AS (
    SELECT *, [email, address, city, country] AS details
    FROM cleaned_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, _execution_date ORDER BY _source_file DESC, _row_seq DESC) = 1
),
changes AS (
    SELECT *
    FROM daily
    QUALIFY lag(details) OVER (PARTITION BY customer_id ORDER BY _execution_date)
            IS DISTINCT FROM details
)
SELECT customer_id, row_number() OVER timeline AS version, email, address, city, country,
       _execution_date AS valid_from,
       lead(_execution_date) OVER timeline AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY _execution_date)
