SELECT order_id,
       CAST(row_number() OVER landing AS integer) AS version,
       order_ts,
       landed_ts,
       order_status,
       lag(order_status) OVER landing AS previous_status
FROM (SELECT DISTINCT order_id, order_ts, landed_ts, order_status FROM shop_orders)
WINDOW landing AS (PARTITION BY order_id ORDER BY landed_ts)
