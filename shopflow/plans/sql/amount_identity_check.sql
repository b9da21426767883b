SELECT 'shop_orders' AS table_name, 'tax_amount' AS identity,
       count(*) FILTER (WHERE subtotal IS NOT NULL AND tax_amount IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE subtotal IS NOT NULL AND tax_amount IS NOT NULL
                          AND tax_amount <> round(subtotal * 0.08, 2)) AS failed_rows
  FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'total_amount',
       count(*) FILTER (WHERE subtotal IS NOT NULL AND tax_amount IS NOT NULL AND shipping_cost IS NOT NULL AND total_amount IS NOT NULL),
       count(*) FILTER (WHERE subtotal IS NOT NULL AND tax_amount IS NOT NULL AND shipping_cost IS NOT NULL AND total_amount IS NOT NULL
                          AND total_amount <> subtotal + tax_amount + shipping_cost)
  FROM shop_orders
UNION ALL
SELECT 'order_items', 'line_total',
       count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL),
       count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
                          AND line_total <> quantity * unit_price)
  FROM order_items
UNION ALL
SELECT 'order_items', 'discount_amount',
       count(*) FILTER (WHERE line_total IS NOT NULL AND discount_amount IS NOT NULL),
       count(*) FILTER (WHERE line_total IS NOT NULL AND discount_amount IS NOT NULL
                          AND discount_amount <> coalesce(round(line_total * discount_pct, 2), 0))
  FROM order_items
UNION ALL
SELECT 'order_items', 'final_amount',
       count(*) FILTER (WHERE line_total IS NOT NULL AND discount_amount IS NOT NULL AND final_amount IS NOT NULL),
       count(*) FILTER (WHERE line_total IS NOT NULL AND discount_amount IS NOT NULL AND final_amount IS NOT NULL
                          AND final_amount <> line_total - discount_amount)
  FROM order_items
