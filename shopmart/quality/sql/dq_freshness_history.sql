SELECT *, check_date - latest_order_date AS lag_days, coalesce(lag_days IN (0, 1), false) AS passed
FROM (
    SELECT day AS check_date,
           (SELECT count(*) FROM raw_orders WHERE _execution_date = day) AS rows_loaded,
           (SELECT max(order_date) FROM revenue_orders
            WHERE _execution_date <= day AND order_date <= day) AS latest_order_date
    FROM load_calendar
)
