-- Logged UPDATE statements on the raw truck table, newest first.
SELECT DISTINCT query_id, query_text, user_name, query_type, start_time FROM query_history
WHERE query_type = 'UPDATE' AND query_text LIKE '%raw_pos.truck%'
ORDER BY start_time DESC
