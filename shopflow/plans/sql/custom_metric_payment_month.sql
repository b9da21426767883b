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
)
SELECT payment_method, order_month,
       count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculation_timestamp
  FROM o
 GROUP BY payment_method, order_month
