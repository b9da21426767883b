SELECT 'bronze_customers' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'bronze_products' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM products) AS row_count
UNION ALL
SELECT 'bronze_orders' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL
SELECT 'bronze_order_items' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM order_items) AS row_count
UNION ALL
SELECT 'silver_customers' AS table_name, 'silver' AS layer, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'silver_products' AS table_name, 'silver' AS layer, (SELECT count(*) FROM products WHERE is_active = 'Y') AS row_count
UNION ALL
SELECT 'silver_orders' AS table_name, 'silver' AS layer, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL
SELECT 'silver_order_items' AS table_name, 'silver' AS layer, (SELECT count(*) FROM order_items) AS row_count
UNION ALL
SELECT 'gold_customer_lifetime_value' AS table_name, 'gold' AS layer, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'gold_product_performance' AS table_name, 'gold' AS layer, (SELECT count(*) FROM products WHERE is_active = 'Y') AS row_count
UNION ALL
SELECT 'gold_daily_sales_summary' AS table_name, 'gold' AS layer, (SELECT count(*) FROM (SELECT DISTINCT strftime(timezone('UTC', order_ts), '%Y-%m-%d') FROM shop_orders)) AS row_count
UNION ALL
SELECT 'gold_category_performance' AS table_name, 'gold' AS layer, (SELECT count(*) FROM (SELECT DISTINCT category FROM products WHERE is_active = 'Y')) AS row_count
