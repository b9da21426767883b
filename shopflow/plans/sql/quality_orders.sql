SELECT count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL, false)) AS valid_order_id,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) AS valid_customer_id,
       count(*) FILTER (WHERE NOT coalesce(order_ts IS NOT NULL, false)) AS valid_order_timestamp,
       count(*) FILTER (WHERE NOT coalesce(total_amount > 0 AND subtotal > 0, false)) AS valid_amounts,
       count(*) FILTER (WHERE NOT coalesce(tax_amount >= 0, false)) AS valid_tax,
       count(*) FILTER (WHERE NOT coalesce(shipping_cost >= 0, false)) AS valid_shipping,
       count(*) FILTER (WHERE NOT coalesce(shipped_ts IS NULL OR shipped_ts >= order_ts, false)) AS valid_shipped_timestamp
  FROM shop_orders
