SELECT customer_id,
       count(*) AS open_orders,
       sum(balance)::DECIMAL(28, 2) AS owed,
       sum(if(age <= 30, balance, 0))::DECIMAL(28, 2) AS days_to_30,
       sum(if(age BETWEEN 31 AND 60, balance, 0))::DECIMAL(28, 2) AS days_31_to_60,
       sum(if(age BETWEEN 61 AND 90, balance, 0))::DECIMAL(28, 2) AS days_61_to_90,
       sum(if(age > 90, balance, 0))::DECIMAL(28, 2) AS days_over_90,
       sum(if(age IS NULL, balance, 0))::DECIMAL(28, 2) AS undated
FROM (SELECT *, (SELECT run_date FROM load_span) - order_date AS age FROM revenue_orders)
JOIN payment_reconciliation USING (order_id)
WHERE balance > 0
GROUP BY customer_id
