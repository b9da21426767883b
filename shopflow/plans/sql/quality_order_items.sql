SELECT count(*) FILTER (WHERE NOT coalesce(order_item_id IS NOT NULL, false)) AS valid_order_item_id,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL, false)) AS valid_order_id,
       count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL, false)) AS valid_product_id,
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS valid_quantity,
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) AS valid_unit_price,
       count(*) FILTER (WHERE NOT coalesce(line_total > 0, false)) AS valid_line_total,
       count(*) FILTER (WHERE NOT coalesce(discount_amount >= 0, false)) AS valid_discount
  FROM order_items
