WITH stock AS (
    SELECT product_id,
           arg_max(v.stock_quantity, arrival) FILTER (v.stock_quantity IS NOT NULL)
               AS stock_quantity,
           max(_execution_date) FILTER (v.stock_quantity IS NOT NULL) AS stock_date
    FROM product_versions v
    GROUP BY product_id
),
sold AS (
    SELECT product_id, sum(quantity) AS units
    FROM revenue_orders
    WHERE (SELECT run_date FROM load_span) - order_date BETWEEN 0 AND 27
    GROUP BY product_id
)
SELECT stock.*,
       coalesce(units, 0)::BIGINT AS units_28d,
       CASE WHEN units > 0 AND stock_quantity IS NOT NULL
            THEN greatest(stock_quantity, 0)::DOUBLE * 28 / units END AS days_of_cover
FROM stock
LEFT JOIN sold USING (product_id)
