SELECT 'retail_dev' AS namespace, 'bronze_customers' AS table_name, 'bronze' AS quality, 'Customer registrations as landed, unchanged' AS comment, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'bronze_products' AS table_name, 'bronze' AS quality, 'Product catalog entries as landed, unchanged' AS comment, (SELECT count(*) FROM products) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'bronze_orders' AS table_name, 'bronze' AS quality, 'Order landings, unchanged: copies and later versions included' AS comment, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'bronze_order_items' AS table_name, 'bronze' AS quality, 'Order-line landings, unchanged: re-sent copies included' AS comment, (SELECT count(*) FROM order_items) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'silver_customers' AS table_name, 'silver' AS quality, 'Customers with email domain and account age; four warn rules counted' AS comment, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'silver_products' AS table_name, 'silver' AS quality, 'Active catalog entries with price band and stock status; four warn rules counted' AS comment, (SELECT count(*) FROM products WHERE is_active = 'Y') AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'silver_orders' AS table_name, 'silver' AS quality, 'Orders with calendar keys, fulfillment days and size band; seven warn rules counted' AS comment, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'silver_order_items' AS table_name, 'silver' AS quality, 'Order lines with effective unit price and discount flag; seven warn rules counted' AS comment, (SELECT count(*) FROM order_items) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'gold_customer_lifetime_value' AS table_name, 'gold' AS quality, 'Per customer: order measures, lifetime value and value segment' AS comment, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'gold_product_performance' AS table_name, 'gold' AS quality, 'Per active product: sales measures over shipped or delivered orders' AS comment, (SELECT count(*) FROM products WHERE is_active = 'Y') AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'gold_daily_sales_summary' AS table_name, 'gold' AS quality, 'Per order day: orders by status, revenue, buyers and cancellation rate' AS comment, (SELECT count(*) FROM (SELECT DISTINCT strftime(timezone('UTC', order_ts), '%Y-%m-%d') FROM shop_orders)) AS row_count
UNION ALL
SELECT 'retail_dev' AS namespace, 'gold_category_performance' AS table_name, 'gold' AS quality, 'Per category: products, sales, stock and availability' AS comment, (SELECT count(*) FROM (SELECT DISTINCT category FROM products WHERE is_active = 'Y')) AS row_count
