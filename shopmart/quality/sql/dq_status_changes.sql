SELECT earliest.order_status AS first_status,
       latest.order_status AS latest_status,
       count(*) AS orders,
       avg(latest._execution_date - earliest._execution_date) AS days,
       coalesce(sum(sale.total_amount), 0)::DECIMAL(28, 2) AS revenue_counted,
       (if(latest_status IN ('COMPLETED', 'DELIVERED', 'SHIPPED', 'PAID'),
           coalesce(sum(latest.total_amount), 0), 0)
        - revenue_counted)::DECIMAL(28, 2) AS revenue_change
FROM stg_orders earliest
JOIN partition_upsert latest USING (order_id)
LEFT JOIN revenue_orders sale USING (order_id)
GROUP BY first_status, latest_status
