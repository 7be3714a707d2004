-- Loyalty rows with a NULL first name.
SELECT * FROM customer_loyalty WHERE first_name IS NULL
