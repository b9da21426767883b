WITH clv AS (
    WITH c AS (
        SELECT *,
               substr(email, instr(email, '@') + 1, 100) AS email_domain,
               CAST(date_diff('day', CAST(timezone('UTC', account_created_ts) AS DATE), DATE '2025-01-01') AS INTEGER) AS account_age_days,
               TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
          FROM customers
    ), m AS (
        SELECT customer_id,
               count(*) AS total_orders,
               CAST(sum(total_amount) AS DECIMAL(20,2)) AS lifetime_value,
               CAST(CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST((sum(total_amount)) * 100 AS HUGEINT)) * sign(count(*)) * ((2 * abs(CAST((sum(total_amount)) * 100 AS HUGEINT)) + abs(count(*))) // (2 * abs(count(*)))) END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(21,2)) AS avg_order_value,
               min(order_ts) AS first_order_date,
               max(order_ts) AS last_order_date,
               count(*) FILTER (WHERE order_status = 'returned') AS returned_orders,
               count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
               CAST(date_diff('day', CAST(timezone('UTC', min(order_ts)) AS DATE), CAST(timezone('UTC', max(order_ts)) AS DATE)) AS INTEGER) AS customer_tenure_days,
               CASE WHEN sum(total_amount) > 5000 THEN 'VIP' WHEN sum(total_amount) > 1000 THEN 'High Value'
                    WHEN sum(total_amount) > 500 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment
          FROM shop_orders
         WHERE customer_id IS NOT NULL
         GROUP BY customer_id
    )
    SELECT c.customer_id, c.id, c.first_name, c.last_name, c.email, c.country, c.account_created_ts, c.loyalty_tier, c.email_domain, c.account_age_days, c.ingestion_timestamp,
           m.total_orders, m.lifetime_value, m.avg_order_value, m.first_order_date, m.last_order_date, m.returned_orders, m.cancelled_orders, m.customer_tenure_days, m.customer_segment,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculation_timestamp
      FROM c LEFT JOIN m ON c.customer_id = m.customer_id
)
SELECT country, customer_segment,
       count(*) AS customers,
       CAST(sum(lifetime_value) AS DECIMAL(30,2)) AS lifetime_value
  FROM clv
 GROUP BY country, customer_segment
