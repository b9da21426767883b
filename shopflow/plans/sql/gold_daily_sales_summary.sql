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
SELECT order_date, order_year, order_month, order_quarter,
       count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(subtotal) AS DECIMAL(20,2)) AS total_subtotal,
       CAST(sum(tax_amount) AS DECIMAL(20,2)) AS total_tax,
       CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS total_shipping,
       CAST(CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST((sum(total_amount)) * 100 AS HUGEINT)) * sign(count(*)) * ((2 * abs(CAST((sum(total_amount)) * 100 AS HUGEINT)) + abs(count(*))) // (2 * abs(count(*)))) END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(21,2)) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(10000 * count(*) FILTER (WHERE order_status = 'cancelled')) * sign(count(*)) * ((2 * abs(10000 * count(*) FILTER (WHERE order_status = 'cancelled')) + abs(count(*))) // (2 * abs(count(*)))) END) AS DOUBLE) / 100 AS cancellation_rate,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculation_timestamp
  FROM o
 GROUP BY order_date, order_year, order_month, order_quarter
 ORDER BY order_date ASC NULLS FIRST
