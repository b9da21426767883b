SELECT count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL, false)) AS valid_product_id,
       count(*) FILTER (WHERE NOT coalesce(product_sku IS NOT NULL, false)) AS valid_sku,
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) AS valid_price,
       count(*) FILTER (WHERE NOT coalesce(stock_quantity >= 0, false)) AS valid_stock,
       count(*) FILTER (WHERE NOT coalesce(is_active = 'Y', false)) AS active_products_only
  FROM products
