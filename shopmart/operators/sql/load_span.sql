SELECT min(_execution_date) AS first_load, max(_execution_date) AS run_date FROM raw_orders
