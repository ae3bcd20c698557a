SELECT order_date, _execution_date AS execution_date,
       _execution_date - order_date AS lag_days,
       count(*) AS orders_added,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue_added,
       sum(revenue_added) OVER (
           PARTITION BY order_date ORDER BY _execution_date)::DECIMAL(28, 2) AS revenue_so_far,
       revenue_so_far / nullif(sum(revenue_added) OVER (PARTITION BY order_date), 0)
           AS share_of_final
FROM revenue_orders
WHERE order_date IS NOT NULL
GROUP BY order_date, _execution_date
