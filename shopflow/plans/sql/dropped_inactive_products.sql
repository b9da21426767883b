SELECT *
  FROM products
 WHERE NOT coalesce(is_active = 'Y', false)
