-- The validation policies of each model.
SELECT 'frequency' AS model, * FROM rated_policies WHERE split = 'validation'
UNION ALL
SELECT 'severity', * FROM rated_policies WHERE split = 'validation' AND has_claim = 1
