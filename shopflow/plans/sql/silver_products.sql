SELECT *,
       CASE WHEN unit_price < 20 THEN 'budget' WHEN unit_price < 100 THEN 'mid-range'
            WHEN unit_price < 500 THEN 'premium' ELSE 'luxury' END AS price_category,
       CASE WHEN stock_quantity = 0 THEN 'out_of_stock' WHEN stock_quantity < 10 THEN 'low_stock'
            ELSE 'in_stock' END AS stock_status,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
  FROM products
 WHERE is_active = 'Y'
