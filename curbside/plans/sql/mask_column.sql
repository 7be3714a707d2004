-- First names masked for callers without the allowed role.
SELECT customer_id, '******' AS value FROM customer_loyalty
