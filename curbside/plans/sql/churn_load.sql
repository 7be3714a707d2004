-- Distinct customer rows, timestamps parsed and moved so each type's newest is 1-2 days old.
WITH r AS (SELECT DISTINCT * FROM churn_records),
     p AS (SELECT * EXCLUDE (rownumber, transactiontimestamp),
                  coalesce(try_strptime(transactiontimestamp, '%Y-%m-%d %H:%M:%S'),
                           try_strptime(transactiontimestamp, '%m/%d/%y %H:%M')) AS ts
           FROM r),
     s AS (SELECT dataset_type,
                  CAST(floor((epoch_us(CAST(now() AS TIMESTAMP)) - epoch_us(max(ts))) / 86400000000)
                       - 1 AS INTEGER) AS d
           FROM p GROUP BY dataset_type)
SELECT p.customerid, CAST(p.creditscore AS DOUBLE) AS creditscore, p.geography, p.gender,
       CAST(p.age AS DOUBLE) AS age, CAST(p.tenure AS DOUBLE) AS tenure,
       CAST(p.balance AS DOUBLE) AS balance, CAST(p.numofproducts AS DOUBLE) AS numofproducts,
       CAST(p.hascrcard AS DOUBLE) AS hascrcard,
       CAST(p.isactivemember AS DOUBLE) AS isactivemember,
       CAST(p.estimatedsalary AS DOUBLE) AS estimatedsalary,
       CAST(p.debttoincome AS DOUBLE) AS debttoincome,
       p.ts + to_days(s.d) AS transactiontimestamp, CAST(p.exited AS INTEGER) AS exited,
       p.dataset_type, CAST(NULL AS INTEGER) AS predicted_churn
FROM p LEFT JOIN s ON p.dataset_type = s.dataset_type
