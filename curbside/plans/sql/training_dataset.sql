-- Distinct orders with the truck features known at order time and the city population.
WITH spine AS (SELECT DISTINCT order_id, order_ts, truck_id, location_id, order_total
               FROM order_header)
SELECT s.order_id, s.order_ts, s.truck_id, s.location_id, s.order_total,
       f.daily_order_count, f.daily_sales, p.city_population
FROM spine s
ASOF LEFT JOIN @feature_view_materialize@ f ON s.truck_id = f.truck_id AND s.order_ts >= f.feature_ts
LEFT JOIN @location_profile@ p ON s.location_id = CAST(p.location_id AS DOUBLE)
