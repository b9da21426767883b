SELECT 'silver_customers' AS table_name, 'valid_customer_id' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) AS failed
  FROM customers
UNION ALL
SELECT 'silver_customers' AS table_name, 'valid_email' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(email IS NOT NULL AND email LIKE '%@%', false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(email IS NOT NULL AND email LIKE '%@%', false)) AS failed
  FROM customers
UNION ALL
SELECT 'silver_customers' AS table_name, 'valid_country' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(country IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(country IS NOT NULL, false)) AS failed
  FROM customers
UNION ALL
SELECT 'silver_customers' AS table_name, 'valid_created_timestamp' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(account_created_ts IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(account_created_ts IS NOT NULL, false)) AS failed
  FROM customers
UNION ALL
SELECT 'silver_products' AS table_name, 'valid_product_id' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(product_id IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL, false)) AS failed
  FROM products
UNION ALL
SELECT 'silver_products' AS table_name, 'valid_sku' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(product_sku IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(product_sku IS NOT NULL, false)) AS failed
  FROM products
UNION ALL
SELECT 'silver_products' AS table_name, 'valid_price' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(unit_price > 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) AS failed
  FROM products
UNION ALL
SELECT 'silver_products' AS table_name, 'valid_stock' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(stock_quantity >= 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(stock_quantity >= 0, false)) AS failed
  FROM products
UNION ALL
SELECT 'silver_products' AS table_name, 'active_products_only' AS rule_name, 'drop' AS action,
       count(*) FILTER (WHERE coalesce(is_active = 'Y', false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(is_active = 'Y', false)) AS failed
  FROM products
UNION ALL
SELECT 'silver_orders' AS table_name, 'valid_order_id' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(order_id IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL, false)) AS failed
  FROM shop_orders
UNION ALL
SELECT 'silver_orders' AS table_name, 'valid_customer_id' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) AS failed
  FROM shop_orders
UNION ALL
SELECT 'silver_orders' AS table_name, 'valid_order_timestamp' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(order_ts IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(order_ts IS NOT NULL, false)) AS failed
  FROM shop_orders
UNION ALL
SELECT 'silver_orders' AS table_name, 'valid_amounts' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(total_amount > 0 AND subtotal > 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(total_amount > 0 AND subtotal > 0, false)) AS failed
  FROM shop_orders
UNION ALL
SELECT 'silver_orders' AS table_name, 'valid_tax' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(tax_amount >= 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(tax_amount >= 0, false)) AS failed
  FROM shop_orders
UNION ALL
SELECT 'silver_orders' AS table_name, 'valid_shipping' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(shipping_cost >= 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(shipping_cost >= 0, false)) AS failed
  FROM shop_orders
UNION ALL
SELECT 'silver_orders' AS table_name, 'valid_shipped_timestamp' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(shipped_ts IS NULL OR shipped_ts >= order_ts, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(shipped_ts IS NULL OR shipped_ts >= order_ts, false)) AS failed
  FROM shop_orders
UNION ALL
SELECT 'silver_order_items' AS table_name, 'valid_order_item_id' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(order_item_id IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(order_item_id IS NOT NULL, false)) AS failed
  FROM order_items
UNION ALL
SELECT 'silver_order_items' AS table_name, 'valid_order_id' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(order_id IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL, false)) AS failed
  FROM order_items
UNION ALL
SELECT 'silver_order_items' AS table_name, 'valid_product_id' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(product_id IS NOT NULL, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL, false)) AS failed
  FROM order_items
UNION ALL
SELECT 'silver_order_items' AS table_name, 'valid_quantity' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(quantity > 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS failed
  FROM order_items
UNION ALL
SELECT 'silver_order_items' AS table_name, 'valid_unit_price' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(unit_price > 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) AS failed
  FROM order_items
UNION ALL
SELECT 'silver_order_items' AS table_name, 'valid_line_total' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(line_total > 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(line_total > 0, false)) AS failed
  FROM order_items
UNION ALL
SELECT 'silver_order_items' AS table_name, 'valid_discount' AS rule_name, 'warn' AS action,
       count(*) FILTER (WHERE coalesce(discount_amount >= 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(discount_amount >= 0, false)) AS failed
  FROM order_items
