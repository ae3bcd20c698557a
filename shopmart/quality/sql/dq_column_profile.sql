WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM (SELECT COLUMNS('^[^_]')::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', * FROM (SELECT COLUMNS('^[^_]')::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM (SELECT COLUMNS('^[^_]')::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments', * FROM (SELECT COLUMNS('^[^_]')::VARCHAR FROM raw_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
business_columns AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_products', 'raw_payments')
      AND NOT starts_with(column_name, '_')
)
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       max(if(is_text, length(value), NULL)) AS max_length,
       min(if(is_text, NULL, value)::DOUBLE) AS min_value,
       max(if(is_text, NULL, value)::DOUBLE) AS max_value
FROM business_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
