SELECT *,
       row_number() OVER best_first AS rank,
       (1 + 10 * (rank - 1) // count(*) OVER ())::INTEGER AS decile,
       sum(lifetime_value) OVER best_first::DECIMAL(28, 2) AS cumulative_value,
       cumulative_value / nullif(sum(lifetime_value) OVER (), 0) AS cumulative_share
FROM (SELECT customer_id, coalesce(lifetime_value, 0) AS lifetime_value FROM mart_customer_ltv)
WINDOW best_first AS (ORDER BY lifetime_value DESC, customer_id)
