SELECT product_id, category, supplier,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
       (units * cost::DECIMAL(38, 2))::DECIMAL(28, 2) AS cost_of_goods,
       (revenue - cost_of_goods)::DECIMAL(28, 2) AS gross_profit,
       row_number() OVER (PARTITION BY category ORDER BY gross_profit DESC, product_id)
           AS category_rank
FROM stg_products
LEFT JOIN revenue_orders USING (product_id)
GROUP BY product_id, category, supplier, cost
