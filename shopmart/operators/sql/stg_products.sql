SELECT * REPLACE (
    trim(product_name, ' ') AS product_name,
    trim(category, ' ') AS category,
    trim(subcategory, ' ') AS subcategory,
    coalesce(price, 0) AS price,
    coalesce(cost, 0) AS cost,
    try_cast(coalesce(price, 0)::DECIMAL(38, 2) - coalesce(cost, 0) AS DECIMAL(18, 2)) AS margin,
    coalesce(stock_quantity, 0) AS stock_quantity)
FROM stg_products_minimal
