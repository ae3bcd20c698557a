SELECT * REPLACE (
    trim(payment_method, ' ') AS payment_method,
    coalesce(payment_amount, 0) AS payment_amount,
    trim(coalesce(payment_status, 'PENDING'), ' ') AS payment_status)
FROM stg_payments_minimal
