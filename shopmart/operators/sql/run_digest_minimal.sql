SELECT 'revenue' AS section, row_number() OVER (ORDER BY order_date DESC NULLS LAST) AS position,
       order_date::VARCHAR AS label, NULL AS category, total_orders AS orders,
       NULL::BIGINT AS quantity,
       '$' || coalesce(total_revenue, 0) AS amount_text,
       '$' || coalesce(average_order_value, 0) AS average_text
FROM mart_revenue_daily_minimal
QUALIFY position <= 3
UNION ALL
SELECT 'products', rank, left(product_name, 29), category, NULL, NULL,
       '$' || coalesce(total_revenue, 0), NULL
FROM mart_top_products_minimal
WHERE rank <= 5
UNION ALL
SELECT 'customers',
       row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id) AS position,
       left(full_name, 29), NULL, total_orders, NULL, '$' || coalesce(lifetime_value, 0), NULL
FROM mart_customer_ltv_minimal
QUALIFY position <= 5
