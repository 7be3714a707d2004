-- NULL names, e-mails and phone numbers.
SELECT 'customer_loyalty' AS table_name, 'NULL_COUNT' AS metric, c AS column_name, v AS value
FROM (SELECT 'first_name' AS c, count(*) FILTER (WHERE first_name IS NULL) AS v FROM customer_loyalty
      UNION ALL SELECT 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM customer_loyalty
      UNION ALL SELECT 'e_mail', count(*) FILTER (WHERE e_mail IS NULL) FROM customer_loyalty
      UNION ALL SELECT 'phone_number', count(*) FILTER (WHERE phone_number IS NULL)
      FROM customer_loyalty)
