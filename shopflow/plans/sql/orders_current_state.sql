SELECT * EXCLUDE (version_rank)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_ts DESC) AS version_rank
          FROM shop_orders)
 WHERE version_rank = 1
