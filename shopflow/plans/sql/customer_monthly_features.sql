WITH snapshots AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS snapshot_ts
), ranked AS (
  SELECT s.snapshot_ts, o.*,
         row_number() OVER (PARTITION BY s.snapshot_ts, o.order_id ORDER BY o.landed_ts DESC) AS version_rank
    FROM snapshots s JOIN shop_orders o ON o.landed_ts < s.snapshot_ts
), known AS (
  SELECT * FROM ranked WHERE version_rank = 1 AND order_ts < snapshot_ts
), measures AS (
  SELECT customer_id, snapshot_ts, count(*) AS orders, sum(total_amount) AS spend,
         count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
         count(*) FILTER (order_ts >= snapshot_ts - INTERVAL 90 DAY) AS orders_90d,
         sum(total_amount) FILTER (order_ts >= snapshot_ts - INTERVAL 90 DAY) AS spend_90d,
         max(order_ts) AS last_order_ts
    FROM known GROUP BY customer_id, snapshot_ts
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_ts DESC) AS version_rank FROM shop_orders)
   WHERE version_rank = 1
), buyers AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_ts) AS snapshot_ts FROM latest
)
SELECT c.customer_id, s.snapshot_ts,
       coalesce(m.orders, 0) AS orders,
       coalesce(m.spend, 0)::DECIMAL(20,2) AS spend,
       coalesce(m.cancelled_orders, 0) AS cancelled_orders,
       coalesce(m.orders_90d, 0) AS orders_90d,
       coalesce(m.spend_90d, 0)::DECIMAL(20,2) AS spend_90d,
       date_diff('day', m.last_order_ts::DATE, s.snapshot_ts::DATE)::INTEGER AS days_since_last_order,
       b.customer_id IS NOT NULL AS bought
  FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL) c
 CROSS JOIN snapshots s
  LEFT JOIN measures m ON m.customer_id = c.customer_id AND m.snapshot_ts = s.snapshot_ts
  LEFT JOIN buyers b ON b.customer_id = c.customer_id AND b.snapshot_ts = s.snapshot_ts
