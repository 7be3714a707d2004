-- The same point-in-time features for an unlabelled spine of all distinct orders.
SELECT order_id, order_ts, truck_id, location_id, daily_order_count, daily_sales, city_population
FROM @training_dataset@ t
