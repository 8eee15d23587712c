SELECT * FROM input_checks WHERE outcome = 'failed' UNION ALL SELECT * FROM money_checks WHERE outcome = 'failed'
