-- Members by month of first order, and how many order again in each later month.
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
           FROM order_header WHERE customer_id IS NOT NULL),
     f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
     e AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(
               cohort_month, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM s),
     a AS (SELECT cohort_month, month, count(*) AS n FROM m JOIN f USING (customer_id) GROUP BY ALL)
SELECT e.cohort_month, CAST(date_diff('month', e.cohort_month, e.month) AS INTEGER) AS months_since,
       cohort_size, coalesce(n, 0) AS active_members, coalesce(n, 0) / cohort_size AS retention
FROM e LEFT JOIN a ON e.cohort_month = a.cohort_month AND e.month = a.month
