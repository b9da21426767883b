WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status IN ('shipped', 'delivered')
    JOIN products p ON p.product_id = i.product_id AND p.is_active = 'Y'
),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id) AS companion_rank
    FROM pairs
),
totals AS (
    SELECT product_id, count(*) AS product_orders FROM baskets GROUP BY product_id
)
SELECT product_id, companion_rank, companion_id, shared_orders, product_orders, shared_orders / product_orders AS share
FROM ranked
JOIN totals USING (product_id)
WHERE companion_rank <= 10
