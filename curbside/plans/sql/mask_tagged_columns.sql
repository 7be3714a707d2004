-- customer_loyalty with its private columns masked.
SELECT customer_id, '******' AS first_name, '******' AS last_name, city, country, postal_code,
       preferred_language, gender, favourite_brand, marital_status, children_count, sign_up_date,
       birthday_date, '******' AS e_mail, '******' AS phone_number
FROM customer_loyalty
