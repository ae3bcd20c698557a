WITH days AS (
    SELECT day AS order_date, coalesce(total_revenue, 0) AS revenue
    FROM load_calendar
    LEFT JOIN mart_revenue_daily mart ON mart.order_date = day
),
baselines AS (
    SELECT *, (
        SELECT if(count(*) = 4, median(earlier.revenue::DECIMAL(38, 3))::DOUBLE, NULL)
        FROM days earlier
        WHERE today.order_date - earlier.order_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM days today
)
SELECT *, if(baseline > 0, revenue / baseline, NULL) AS ratio,
       CASE WHEN ratio IS NULL THEN 'unknown'
            WHEN ratio > 2 THEN 'spike'
            WHEN ratio < 0.5 THEN 'drop'
            ELSE 'normal' END AS verdict
FROM baselines
