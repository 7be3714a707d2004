-- Production after the exchange: the corrected and labelled trucks.
SELECT truck_id, menu_type_id, primary_city, region, iso_region, country, iso_country_code,
       franchise_flag, year, CASE WHEN make = 'Ford_' THEN 'Ford' ELSE make END AS make, model,
       ev_flag, franchise_id, truck_opening_date,
       CAST(year AS VARCHAR) || ' ' || (CASE WHEN make = 'Ford_' THEN 'Ford' ELSE make END) || ' '
         || replace(model, ' ', '_') AS truck_type
FROM truck
