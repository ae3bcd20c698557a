SELECT id AS product_id, product_name, category, subcategory, price, cost,
       try_cast(gain AS DECIMAL(18, 2)) AS margin,
       CASE WHEN price > 0 THEN divide_to_cents(scaled_gain, price_cents) ELSE 0 END AS margin_pct,
       stock_quantity, supplier, _loaded_at, _execution_date
FROM (
    SELECT *, read_id(product_id) AS id,
           price::DECIMAL(38, 2) - cost AS gain,
           gain * 10000 AS scaled_gain,
           (price::DECIMAL(38, 2) * 100)::HUGEINT AS price_cents
    FROM raw_products
    WHERE product_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _execution_date, _source_file, _row_seq) = 1
