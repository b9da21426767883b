SELECT count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) AS valid_customer_id,
       count(*) FILTER (WHERE NOT coalesce(email IS NOT NULL AND email LIKE '%@%', false)) AS valid_email,
       count(*) FILTER (WHERE NOT coalesce(country IS NOT NULL, false)) AS valid_country,
       count(*) FILTER (WHERE NOT coalesce(account_created_ts IS NOT NULL, false)) AS valid_created_timestamp
  FROM customers
