-- An exact copy of the truck table.
SELECT * FROM truck
