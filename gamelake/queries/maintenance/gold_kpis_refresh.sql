WITH fresh AS (SELECT * EXCLUDE (scope) FROM kpis__whole__current_rows)
SELECT *, true AS changed FROM (SELECT * FROM fresh EXCEPT SELECT * FROM gold_kpis)
UNION ALL
SELECT *, false FROM (SELECT * FROM fresh INTERSECT SELECT * FROM gold_kpis)
