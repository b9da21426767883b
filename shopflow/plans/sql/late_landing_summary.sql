SELECT strftime(timezone('UTC', order_ts), '%Y-%m-%d') AS order_date,
       count(*) AS landed_rows,
       count(*) FILTER (WHERE epoch_us(landed_ts) - epoch_us(order_ts) > 86400000000) AS late_rows,
       max(epoch_us(landed_ts) - epoch_us(order_ts)) / 3600000000.0 AS max_delay_hours
  FROM shop_orders
 GROUP BY 1
