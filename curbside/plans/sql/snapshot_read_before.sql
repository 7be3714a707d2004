-- The development trucks just before the faulty backfill: corrected makes, no labels yet.
SELECT truck_id, CASE WHEN make = 'Ford_' THEN 'Ford' ELSE make END AS make,
       CAST(NULL AS VARCHAR) AS truck_type
FROM truck
