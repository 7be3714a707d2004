-- Vancouver locations in 20 equal-width bins of mean shift sales.
WITH v AS (SELECT avg(shift_sales) AS v FROM @shift_sales@ s
           WHERE city = 'Vancouver' AND shift_sales IS NOT NULL GROUP BY location_id),
     b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM v),
     c AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(20, CAST(floor((v.v - b.lo) / b.w) AS INTEGER) + 1) END AS bin,
                  count(*) AS n
           FROM v, b GROUP BY 1)
SELECT g.bin, b.lo + (g.bin - 1) * b.w AS bin_start, b.lo + (g.bin - 1) * b.w + b.w AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS location_count
FROM (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i)) g
CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
WHERE b.lo IS NOT NULL
