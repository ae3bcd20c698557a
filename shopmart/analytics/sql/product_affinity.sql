WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers,
           count(DISTINCT customer_id) OVER () AS customers
    FROM (SELECT DISTINCT customer_id, product_id FROM revenue_orders)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY buyers >= greatest(3, customers / 2000)
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS buyers_both, a.buyers AS buyers_a, b.buyers AS buyers_b,
       buyers_both * a.customers / (a.buyers * b.buyers) AS lift
FROM purchases a
JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers, a.customers
HAVING buyers_both >= greatest(3, a.customers / 2000)
