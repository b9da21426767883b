WITH visits AS (
    SELECT DISTINCT CAST(order_ts AS DATE) AS day, customer_id FROM shop_orders WHERE order_ts IS NOT NULL
),
days AS (
    SELECT DISTINCT day FROM visits
)
SELECT
    strftime(d.day, '%Y-%m-%d') AS order_date,
    count(DISTINCT v.customer_id) FILTER (v.day = d.day) AS unique_customers,
    count(DISTINCT v.customer_id) FILTER (v.day > d.day - 7) AS last_7_days,
    count(DISTINCT v.customer_id) FILTER (v.day > d.day - 30) AS last_30_days,
    count(DISTINCT v.customer_id) FILTER (v.day >= date_trunc('month', d.day)) AS month_to_date,
    count(DISTINCT v.customer_id) FILTER (v.day >= date_trunc('year', d.day)) AS year_to_date
FROM days d
JOIN visits v ON v.day <= d.day AND v.day > d.day - 370
GROUP BY d.day
