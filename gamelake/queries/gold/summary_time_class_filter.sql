SELECT 'fast' AS setting, * FROM gold_summary WHERE time_class IN ('bullet', 'blitz')
UNION ALL
SELECT 'all', * FROM gold_summary
