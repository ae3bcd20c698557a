WITH grid AS (
    SELECT category, unnest((SELECT list(day) FROM load_calendar)) AS order_date
    FROM (SELECT DISTINCT category FROM stg_products WHERE category IS NOT NULL)
),
sold AS (
    SELECT category, order_date, sum(total_amount) AS amount
    FROM revenue_orders
    JOIN stg_products USING (product_id)
    GROUP BY category, order_date
)
SELECT category, order_date,
       coalesce(amount, 0)::DECIMAL(28, 2) AS revenue,
       sum(revenue) OVER week / count(*) OVER week AS average_7d,
       sum(revenue) OVER (
           PARTITION BY category, date_trunc('month', order_date) ORDER BY order_date
       )::DECIMAL(28, 2) AS month_to_date,
       (revenue - lag(revenue, 7) OVER (PARTITION BY category ORDER BY order_date))::DECIMAL(28, 2)
           AS change_7d
FROM grid
LEFT JOIN sold USING (category, order_date)
WINDOW week AS (PARTITION BY category ORDER BY order_date ROWS 6 PRECEDING)
