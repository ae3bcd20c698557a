SELECT order_date,
       sum(amount)::DECIMAL(28, 2) AS staged_amount,
       sum(if(is_sale, 0, amount))::DECIMAL(28, 2) AS excluded_amount,
       sum(if(is_sale, amount, 0))::DECIMAL(28, 2) AS revenue,
       sum(if(is_sale AND lacks_customer, amount, 0))::DECIMAL(28, 2) AS without_customer,
       sum(if(is_sale AND lacks_product, amount, 0))::DECIMAL(28, 2) AS without_product
FROM (
    SELECT order_date, coalesce(total_amount, 0) AS amount,
           order_id IN (SELECT order_id FROM revenue_orders) AS is_sale,
           NOT EXISTS (FROM stg_customers c WHERE c.customer_id = o.customer_id) AS lacks_customer,
           NOT EXISTS (FROM stg_products p WHERE p.product_id = o.product_id) AS lacks_product
    FROM stg_orders o
)
GROUP BY order_date
