SELECT rank, product_name AS name, category, total_quantity AS quantity,
       total_revenue AS revenue, order_count AS orders
FROM mart_top_products
WHERE rank <= 10
