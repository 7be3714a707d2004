-- Every default metric bound to customer_loyalty.
SELECT * FROM @duplicate_count@ a
UNION ALL SELECT * FROM @null_count@ b WHERE column_name <> 'phone_number'
UNION ALL SELECT * FROM @invalid_email_count@ c
