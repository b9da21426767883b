SELECT customer_id,
       count(*) AS registrations,
       min(id) AS first_id,
       max(id) AS last_id,
       count(DISTINCT email) AS distinct_emails
  FROM customers
 WHERE customer_id IS NOT NULL
 GROUP BY customer_id
HAVING count(*) > 1
