WITH perf AS (
    WITH p AS (
        SELECT *,
               CASE WHEN unit_price < 20 THEN 'budget' WHEN unit_price < 100 THEN 'mid-range'
                    WHEN unit_price < 500 THEN 'premium' ELSE 'luxury' END AS price_category,
               CASE WHEN stock_quantity = 0 THEN 'out_of_stock' WHEN stock_quantity < 10 THEN 'low_stock'
                    ELSE 'in_stock' END AS stock_status,
               TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
          FROM products
         WHERE is_active = 'Y'
    ), m AS (
        SELECT i.product_id,
               CAST(sum(i.quantity) AS BIGINT) AS total_units_sold,
               CAST(sum(i.final_amount) AS DECIMAL(20,2)) AS total_revenue,
               count(i.order_item_id) AS total_transactions,
               CAST(sum(i.discount_amount) AS DECIMAL(20,2)) AS total_discounts_given,
               CAST((sum(i.final_amount)) * 100 AS HUGEINT) AS rev_c,
               CAST((sum(i.discount_amount)) * 100 AS HUGEINT) AS disc_c,
               sum(i.quantity) AS units
          FROM order_items i
          JOIN shop_orders o ON i.order_id = o.order_id
         WHERE o.order_status IN ('shipped', 'delivered')
         GROUP BY i.product_id
    )
    SELECT p.product_id, p.id, p.product_sku, p.category, p.brand, p.product_name, p.unit_price, p.stock_quantity, p.is_active, p.price_category, p.stock_status, p.ingestion_timestamp,
           m.total_units_sold,
           m.total_revenue,
           m.total_transactions,
           CAST(CAST((CASE WHEN (m.units) = 0 THEN NULL ELSE sign(m.rev_c) * sign(m.units) * ((2 * abs(m.rev_c) + abs(m.units)) // (2 * abs(m.units))) END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(21,2)) AS avg_selling_price,
           m.total_discounts_given,
           CAST(CAST((CASE WHEN (m.rev_c + m.disc_c) = 0 THEN NULL ELSE sign(10000 * m.disc_c) * sign(m.rev_c + m.disc_c) * ((2 * abs(10000 * m.disc_c) + abs(m.rev_c + m.disc_c)) // (2 * abs(m.rev_c + m.disc_c))) END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(27,2)) AS avg_discount_pct,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculation_timestamp
      FROM p LEFT JOIN m ON p.product_id = m.product_id
)
SELECT category,
       count(product_id) AS total_products,
       CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold,
       CAST(sum(total_revenue) AS DECIMAL(30,2)) AS total_revenue,
       CAST(CAST((CASE WHEN (count(product_id)) = 0 THEN NULL ELSE sign(CAST((sum(total_revenue)) * 100 AS HUGEINT)) * sign(count(product_id)) * ((2 * abs(CAST((sum(total_revenue)) * 100 AS HUGEINT)) + abs(count(product_id))) // (2 * abs(count(product_id)))) END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(31,2)) AS avg_revenue_per_product,
       CAST(sum(stock_quantity) AS BIGINT) AS total_stock_quantity,
       count(*) FILTER (WHERE stock_status = 'out_of_stock') AS out_of_stock_products,
       CAST((CASE WHEN (count(product_id)) = 0 THEN NULL ELSE sign(10000 * (count(product_id) - count(*) FILTER (WHERE stock_status = 'out_of_stock'))) * sign(count(product_id)) * ((2 * abs(10000 * (count(product_id) - count(*) FILTER (WHERE stock_status = 'out_of_stock'))) + abs(count(product_id))) // (2 * abs(count(product_id)))) END) AS DOUBLE) / 100 AS stock_availability_pct,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculation_timestamp
  FROM perf
 GROUP BY category
 ORDER BY total_revenue DESC NULLS LAST
