SELECT product_id, product_name, category,
       sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
       count(*) AS order_count,
       row_number() OVER (
           PARTITION BY period_start ORDER BY total_revenue DESC NULLS LAST, product_id) AS rank,
       period_start,
       period_start + 6 AS period_end
FROM (SELECT *, date_trunc('week', order_date)::DATE AS period_start FROM revenue_orders)
JOIN stg_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY period_start, product_id, product_name, category
QUALIFY rank <= 50
