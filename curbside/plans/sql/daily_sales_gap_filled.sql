-- Hamburg's sales on every day of February 2022, zero on days without sales.
WITH s AS (SELECT date, sum(price) AS daily_sales FROM @orders_analytics@ o
           WHERE country = 'Germany' AND primary_city = 'Hamburg'
             AND date >= DATE '2022-02-01' AND date < DATE '2022-03-01'
           GROUP BY date),
     d AS (SELECT CAST(DATE '2022-02-01' + to_days(CAST(i AS INTEGER)) AS DATE) AS date
           FROM range(0, 28) t(i))
SELECT d.date, coalesce(s.daily_sales, CAST(0 AS DECIMAL(38,4))) AS daily_sales
FROM d LEFT JOIN s ON d.date = s.date ORDER BY d.date
