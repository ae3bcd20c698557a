SELECT * REPLACE (amount::DECIMAL(28, 2) AS amount)
FROM (
    SELECT 'raw_orders', 'raw', count(*), sum(total_amount) FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'raw', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'raw_products', 'raw', count(*), sum(price) FROM raw_products
    UNION ALL SELECT 'raw_payments', 'raw', count(*), sum(payment_amount) FROM raw_payments
    UNION ALL SELECT 'stg_orders', 'staging', count(*), sum(total_amount) FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'staging', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_products', 'staging', count(*), sum(price) FROM stg_products
    UNION ALL SELECT 'stg_payments', 'staging', count(*), sum(payment_amount) FROM stg_payments
    UNION ALL
    SELECT mart, 'mart', count(item), sum(revenue)
    FROM (VALUES ('mart_revenue_daily'), ('mart_top_products'), ('mart_customer_ltv')) marts (mart)
    LEFT JOIN transform_warehouse USING (mart)
    GROUP BY mart
) AS totals (table_name, layer, row_count, amount)
