SELECT *, bool_and(passed) OVER () AS suite_passed
FROM (
    SELECT 'raw_orders', 'count_check', count(*), count(*) > 0 FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'count_check', count(*), count(*) > 0 FROM raw_customers
    UNION ALL SELECT 'raw_products', 'count_check', count(*), count(*) > 0 FROM raw_products
    UNION ALL SELECT 'raw_payments', 'count_check', count(*), count(*) > 0 FROM raw_payments
    UNION ALL
    SELECT 'raw_orders', 'null_pk_check', count(*) - count(order_id), count(*) = count(order_id)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'date_valid_check', count(*), count(*) = 0
    FROM (SELECT read_date(order_date) AS day FROM raw_orders)
    WHERE day IS NULL OR day < DATE '2000-01-01' OR day > (SELECT run_date FROM load_span)
) AS outcomes (table_name, check_name, observed, passed)
