WITH o AS (
    SELECT *,
           strftime(timezone('UTC', order_ts), '%Y-%m-%d') AS order_date,
           strftime(timezone('UTC', order_ts), '%Y') AS order_year,
           strftime(timezone('UTC', order_ts), '%Y-%m') AS order_month,
           strftime(timezone('UTC', order_ts), '%Y') || '-' || lpad(CAST(quarter(timezone('UTC', order_ts)) AS VARCHAR), 2, '0') AS order_quarter,
           CAST(date_diff('day', CAST(timezone('UTC', order_ts) AS DATE), CAST(timezone('UTC', shipped_ts) AS DATE)) AS INTEGER) AS fulfillment_days,
           CASE WHEN total_amount < 50 THEN 'small' WHEN total_amount < 200 THEN 'medium'
                WHEN total_amount < 500 THEN 'large' ELSE 'xlarge' END AS order_size,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
      FROM shop_orders
), daily AS (
    SELECT order_date, order_year, order_month, order_quarter,
           count(*) AS total_orders, sum(total_amount) AS total_revenue
      FROM o
     GROUP BY order_date, order_year, order_month, order_quarter
), t AS (
    SELECT (SELECT CAST(sum(total_orders) AS BIGINT) FROM daily) AS mart_orders,
           (SELECT count(*) FROM o) AS silver_orders,
           (SELECT CAST(sum(total_revenue) AS DECIMAL(30,2)) FROM daily) AS mart_revenue,
           (SELECT CAST(sum(total_amount) AS DECIMAL(30,2)) FROM o) AS silver_revenue
)
SELECT mart_orders, silver_orders, mart_revenue, silver_revenue,
       coalesce(mart_orders, 0) = silver_orders AND mart_revenue IS NOT DISTINCT FROM silver_revenue AS matches
  FROM t
