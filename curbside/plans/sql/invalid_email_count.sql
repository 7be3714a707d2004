-- Non-NULL e-mails that do not fully match the address pattern.
SELECT 'customer_loyalty' AS table_name, 'INVALID_EMAIL_COUNT' AS metric, 'e_mail' AS column_name,
       count(*) FILTER (WHERE e_mail IS NOT NULL AND NOT regexp_full_match(
         e_mail, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}$')) AS value
FROM customer_loyalty
