SELECT 'revenue' AS section, row_number() OVER (ORDER BY date DESC NULLS LAST) AS position,
       date::VARCHAR AS label, NULL AS category, orders, quantity,
       coalesce(revenue, 0)::VARCHAR AS amount_text, coalesce(aov, 0)::VARCHAR AS average_text
FROM report_recent_revenue
QUALIFY position <= 5
UNION ALL
SELECT 'products', rank, left(name, 24), category, NULL, NULL, coalesce(revenue, 0)::VARCHAR, NULL
FROM report_top_products
WHERE rank <= 5
UNION ALL
SELECT 'customers', row_number() OVER (ORDER BY ltv DESC NULLS LAST, id) AS position,
       left(name, 24), NULL, orders, NULL, coalesce(ltv, 0)::VARCHAR, NULL
FROM report_top_customers
QUALIFY position <= 5
