WITH received AS (
    SELECT order_id, count(*) AS attempts, sum(payment_amount) AS amount
    FROM stg_payments
    WHERE payment_status = 'COMPLETED' AND order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id,
       coalesce(attempts, 0) AS payments,
       coalesce(amount, 0)::DECIMAL(28, 2) AS paid,
       if(sale.order_id IS NULL, 0, total_amount) AS due,
       (due - paid)::DECIMAL(28, 2) AS balance,
       CASE WHEN order_id NOT IN (SELECT order_id FROM stg_orders) THEN 'no_order'
            WHEN sale.order_id IS NULL THEN 'not_revenue'
            WHEN due IS NULL THEN 'unknown_total'
            WHEN balance = 0 THEN 'settled'
            WHEN payments = 0 THEN 'unpaid'
            WHEN balance > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS state
FROM revenue_orders sale
FULL JOIN received USING (order_id)
