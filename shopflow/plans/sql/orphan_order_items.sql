SELECT i.*
  FROM order_items i
 WHERE i.order_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
