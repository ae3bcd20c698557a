WITH at_cut AS (
    SELECT customer_id, count(*) AS orders
    FROM revenue_orders sale
    JOIN stg_customers account USING (customer_id)
    WHERE greatest(sale._execution_date, account._execution_date)
          <= (SELECT run_date - 7 FROM load_span)
    GROUP BY customer_id
)
SELECT mart.*,
       CASE WHEN orders IS NULL THEN 'inserted'
            WHEN orders < total_orders THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM mart_customer_ltv mart
LEFT JOIN at_cut USING (customer_id)
