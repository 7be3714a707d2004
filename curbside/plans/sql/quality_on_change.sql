-- After every landed batch the suite covers all rows: the final state is the whole-table suite.
SELECT * FROM @quality_suite@ q
