SELECT *,
       substr(email, instr(email, '@') + 1, 100) AS email_domain,
       CAST(date_diff('day', CAST(timezone('UTC', account_created_ts) AS DATE), DATE '2025-01-01') AS INTEGER) AS account_age_days,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
  FROM customers
