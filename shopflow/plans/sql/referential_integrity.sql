SELECT 'shop_orders.customer_id->customers.customer_id' AS relation,
       count(*) AS child_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows
  FROM shop_orders c
  LEFT JOIN (SELECT DISTINCT customer_id AS k FROM customers WHERE customer_id IS NOT NULL) p ON c.customer_id = p.k
 WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'order_items.order_id->shop_orders.order_id' AS relation,
       count(*) AS child_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows
  FROM order_items c
  LEFT JOIN (SELECT DISTINCT order_id AS k FROM shop_orders WHERE order_id IS NOT NULL) p ON c.order_id = p.k
 WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_items.product_id->products.product_id' AS relation,
       count(*) AS child_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows
  FROM order_items c
  LEFT JOIN (SELECT DISTINCT product_id AS k FROM products WHERE product_id IS NOT NULL) p ON c.product_id = p.k
 WHERE c.product_id IS NOT NULL
