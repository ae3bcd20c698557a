SELECT coalesce(sum(daily.total_revenue), 0)::DECIMAL(28, 2) AS total_revenue,
       coalesce(sum(daily.total_orders), 0)::BIGINT AS total_orders,
       coalesce(avg(average_order_value), 0) AS avg_order_value,
       (SELECT count(*) FROM mart_customer_ltv) AS total_customers,
       (SELECT coalesce(avg(lifetime_value), 0) FROM mart_customer_ltv) AS avg_ltv,
       (SELECT count(*) FROM mart_top_products) AS total_products,
       format('${}{:,}.{}',
              if(sum(daily.total_revenue) < 0, '-', ''),
              trunc(abs(coalesce(sum(daily.total_revenue), 0)))::HUGEINT,
              right(coalesce(sum(daily.total_revenue), 0)::VARCHAR, 2)) AS total_revenue_text
FROM mart_revenue_daily daily
