-- Every day from the first load of orders to the latest.
SELECT unnest(generate_series(first_load, run_date, INTERVAL 1 DAY))::DATE AS day FROM load_span
