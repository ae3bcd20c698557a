SELECT payment_date, payment_method,
       count(*) AS payments,
       count(*) FILTER (payment_status = 'COMPLETED') AS completed,
       count(*) FILTER (payment_status = 'PENDING') AS pending,
       count(*) FILTER (payment_status = 'FAILED') AS failed,
       sum(if(payment_status = 'COMPLETED', payment_amount, 0))::DECIMAL(28, 2) AS collected,
       failed / nullif(completed + failed, 0) AS failure_rate
FROM stg_payments
GROUP BY payment_date, payment_method
