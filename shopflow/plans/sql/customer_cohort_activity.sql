WITH m AS (
    SELECT DISTINCT customer_id, strftime(timezone('UTC', order_ts), '%Y-%m') AS order_month
      FROM shop_orders
     WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
), c AS (
    SELECT customer_id, min(order_month) AS cohort_month FROM m GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
)
SELECT c.cohort_month,
       m.order_month,
       CAST((CAST(substr(m.order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(m.order_month, 6, 2) AS INTEGER))
          - (CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INTEGER)) AS INTEGER)
         AS months_since_first,
       s.cohort_size,
       count(*) AS active_customers
  FROM m
  JOIN c ON m.customer_id = c.customer_id
  JOIN sizes s ON s.cohort_month = c.cohort_month
 GROUP BY c.cohort_month, m.order_month, s.cohort_size
