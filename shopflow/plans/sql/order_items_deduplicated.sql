SELECT DISTINCT * FROM order_items
