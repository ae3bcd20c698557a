WITH stored AS (
    SELECT 'raw_orders' AS table_name, read_id(customer_id) AS id, _execution_date AS delivered,
           [shipping_address] AS personal
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', read_id(customer_id), _execution_date,
           [first_name, last_name, email, phone, address, city]
    FROM raw_customers
    UNION ALL
    SELECT 'stg_orders', customer_id, NULL, [shipping_address] FROM stg_orders
    UNION ALL
    SELECT 'stg_customers', customer_id, NULL,
           [first_name, last_name, full_name, email, phone, address, city]
    FROM stg_customers
    UNION ALL
    SELECT 'mart_customer_ltv', customer_id, NULL, [full_name, email] FROM mart_customer_ltv
), dormant AS (
    SELECT customer_id FROM stg_customers
    EXCEPT
    SELECT id FROM stored WHERE delivered > (SELECT max(_execution_date) - 90 FROM raw_orders)
)
SELECT table_name, id AS customer_id, dormant.customer_id IS NOT NULL AS erased,
       count(*) AS row_count,
       sum(if(dormant.customer_id IS NULL, list_count(personal), 0))::BIGINT AS personal_values
FROM stored
LEFT JOIN dormant ON dormant.customer_id = id
GROUP BY 1, 2, 3
