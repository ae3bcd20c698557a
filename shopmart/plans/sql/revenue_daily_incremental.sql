SELECT *, EXISTS (
    FROM revenue_orders sale
    WHERE sale.order_date IS NOT DISTINCT FROM mart.order_date
      AND sale._execution_date > (SELECT run_date - 7 FROM load_span)
) AS refreshed
FROM mart_revenue_daily mart
