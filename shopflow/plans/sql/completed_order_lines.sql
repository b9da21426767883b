WITH i AS (
    SELECT *,
           CASE WHEN quantity IS NULL OR final_amount IS NULL THEN NULL
                ELSE CAST(CAST((CASE WHEN (quantity) = 0 THEN NULL ELSE sign(CAST((final_amount) * 100 AS HUGEINT)) * sign(quantity) * ((2 * abs(CAST((final_amount) * 100 AS HUGEINT)) + abs(quantity)) // (2 * abs(quantity))) END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(11,2)) END AS effective_unit_price,
           coalesce(discount_amount > 0, false) AS has_discount,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
      FROM order_items
)
SELECT i.id, i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total, i.discount_pct, i.discount_amount, i.final_amount, i.landed_ts, i.effective_unit_price, i.has_discount, i.ingestion_timestamp
  FROM i
  JOIN shop_orders o ON i.order_id = o.order_id
 WHERE o.order_status IN ('shipped', 'delivered')
