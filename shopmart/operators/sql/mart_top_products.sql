SELECT product_id, product_name, category,
       sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
       count(*) AS order_count,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id) AS rank,
       (SELECT run_date - 7 FROM load_span) AS period_start,
       (SELECT run_date FROM load_span) AS period_end
FROM revenue_orders
JOIN stg_products USING (product_id)
GROUP BY product_id, product_name, category
QUALIFY rank <= 50
