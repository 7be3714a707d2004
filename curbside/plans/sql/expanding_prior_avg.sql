-- Shift rows with the mean of all earlier sales of the same location and shift.
SELECT s.*, avg(shift_sales) OVER (PARTITION BY location_id, shift ORDER BY date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS avg_location_shift_sales
FROM @shift_sales@ s
