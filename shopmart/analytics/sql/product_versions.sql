-- Every keyed raw product, numbered in load order.
SELECT read_id(r.product_id) AS product_id, price, stock_quantity, _execution_date,
       row_number() OVER (ORDER BY _execution_date, _source_file, _row_seq) AS arrival
FROM raw_products r
WHERE r.product_id IS NOT NULL
