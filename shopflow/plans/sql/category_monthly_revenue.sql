WITH o AS (
    SELECT order_id, strftime(timezone('UTC', order_ts), '%Y-%m') AS order_month
      FROM shop_orders
     WHERE order_status IN ('shipped', 'delivered')
), p AS (
    SELECT product_id, category FROM products WHERE is_active = 'Y'
)
SELECT p.category, o.order_month,
       CAST(sum(i.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(i.final_amount) AS DECIMAL(30,2)) AS total_revenue,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculation_timestamp
  FROM order_items i
  JOIN o ON i.order_id = o.order_id
  JOIN p ON i.product_id = p.product_id
 GROUP BY p.category, o.order_month
