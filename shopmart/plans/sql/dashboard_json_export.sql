SELECT report, position, entry[1] AS field, entry[2] AS text_value, entry[3] AS number_value
FROM (
    SELECT 'summary', 1, unnest([
        ('total_revenue', NULL::VARCHAR, total_revenue::DOUBLE),
        ('total_orders', NULL, total_orders), ('avg_order_value', NULL, avg_order_value),
        ('total_customers', NULL, total_customers), ('avg_ltv', NULL, avg_ltv),
        ('total_products', NULL, total_products)])
    FROM summary_kpis
    UNION ALL
    SELECT 'revenue', row_number() OVER (ORDER BY date DESC NULLS LAST), unnest([
        ('date', date::VARCHAR, NULL::DOUBLE), ('orders', NULL, orders),
        ('quantity', NULL, quantity), ('revenue', NULL, revenue), ('aov', NULL, aov)])
    FROM report_recent_revenue
    UNION ALL
    SELECT 'products', rank, unnest([
        ('rank', NULL::VARCHAR, rank::DOUBLE), ('name', name, NULL), ('category', category, NULL),
        ('quantity', NULL, quantity), ('revenue', NULL, revenue), ('orders', NULL, orders)])
    FROM report_top_products
    UNION ALL
    SELECT 'customers', row_number() OVER (ORDER BY ltv DESC NULLS LAST, id), unnest([
        ('id', NULL::VARCHAR, id::DOUBLE), ('name', name, NULL), ('email', email, NULL),
        ('orders', NULL, orders), ('ltv', NULL, ltv), ('aov', NULL, aov)])
    FROM report_top_customers
) AS entries (report, position, entry)
