-- Ordinal codes and clipped unit-range values, fitted on the original rows.
WITH c AS @churn_load@,
     fit AS (SELECT * FROM c WHERE dataset_type = 'original'),
     lv AS (SELECT (SELECT list_sort(list(DISTINCT geography)) FROM fit
                    WHERE geography IS NOT NULL) AS geo,
                   (SELECT list_sort(list(DISTINCT gender)) FROM fit
                    WHERE gender IS NOT NULL) AS gen),
     b AS (SELECT min(estimatedsalary) AS lo_estimatedsalary, max(estimatedsalary) AS hi_estimatedsalary,
       min(balance) AS lo_balance, max(balance) AS hi_balance,
       min(creditscore) AS lo_creditscore, max(creditscore) AS hi_creditscore,
       min(age) AS lo_age, max(age) AS hi_age,
       min(tenure) AS lo_tenure, max(tenure) AS hi_tenure,
       min(debttoincome) AS lo_debttoincome, max(debttoincome) AS hi_debttoincome
           FROM fit)
SELECT c.customerid, c.transactiontimestamp, c.dataset_type,
       CAST(coalesce(list_position(lv.geo, c.geography), len(lv.geo) + 1) - 1 AS DOUBLE)
         AS geography_oe,
       CAST(coalesce(list_position(lv.gen, c.gender), len(lv.gen) + 1) - 1 AS DOUBLE)
         AS gender_oe,
       CASE WHEN c.estimatedsalary IS NULL THEN NULL WHEN b.hi_estimatedsalary = b.lo_estimatedsalary THEN 0.0 ELSE least(greatest((c.estimatedsalary - b.lo_estimatedsalary) / (b.hi_estimatedsalary - b.lo_estimatedsalary), 0.0), 1.0) END AS estimatedsalary_ss,
       CASE WHEN c.balance IS NULL THEN NULL WHEN b.hi_balance = b.lo_balance THEN 0.0 ELSE least(greatest((c.balance - b.lo_balance) / (b.hi_balance - b.lo_balance), 0.0), 1.0) END AS balance_ss,
       CASE WHEN c.creditscore IS NULL THEN NULL WHEN b.hi_creditscore = b.lo_creditscore THEN 0.0 ELSE least(greatest((c.creditscore - b.lo_creditscore) / (b.hi_creditscore - b.lo_creditscore), 0.0), 1.0) END AS creditscore_ss,
       CASE WHEN c.age IS NULL THEN NULL WHEN b.hi_age = b.lo_age THEN 0.0 ELSE least(greatest((c.age - b.lo_age) / (b.hi_age - b.lo_age), 0.0), 1.0) END AS age_ss,
       CASE WHEN c.tenure IS NULL THEN NULL WHEN b.hi_tenure = b.lo_tenure THEN 0.0 ELSE least(greatest((c.tenure - b.lo_tenure) / (b.hi_tenure - b.lo_tenure), 0.0), 1.0) END AS tenure_ss,
       CASE WHEN c.debttoincome IS NULL THEN NULL WHEN b.hi_debttoincome = b.lo_debttoincome THEN 0.0 ELSE least(greatest((c.debttoincome - b.lo_debttoincome) / (b.hi_debttoincome - b.lo_debttoincome), 0.0), 1.0) END AS debttoincome_ss
FROM c CROSS JOIN lv CROSS JOIN b
