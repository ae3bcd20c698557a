SELECT *, bool_and(passed) OVER () AS suite_passed
FROM (
    SELECT 'mart_revenue_daily', 'revenue_positive', count(*) FILTER (total_revenue < 0) AS n, n = 0
    FROM mart_revenue_daily
    UNION ALL
    SELECT 'mart_revenue_daily', 'no_duplicates', count(*) - count(DISTINCT order_date) AS n, n = 0
    FROM mart_revenue_daily
    UNION ALL
    SELECT 'mart_revenue_daily', 'freshness', days, coalesce(days <= 1, false)
    FROM (SELECT run_date - (SELECT max(order_date) FROM mart_revenue_daily) AS days FROM load_span)
    UNION ALL
    SELECT 'mart_customer_ltv', 'ltv_non_negative', count(*) FILTER (lifetime_value < 0) AS n, n = 0
    FROM mart_customer_ltv
    UNION ALL
    SELECT 'mart_top_products', 'top_products_exist', count(*) AS n, n > 0 FROM mart_top_products
) AS outcomes (table_name, check_name, observed, passed)
