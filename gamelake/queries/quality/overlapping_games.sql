WITH live AS (SELECT * FROM own_games WHERE duration > 0 AND time_class IS DISTINCT FROM 'daily')
SELECT a.row_id, a.username, a.date, count(*) - 1 AS overlap_count,
    count(*) FILTER (b.date <= a.date) AS running_at_start
FROM live AS a
JOIN live AS b ON a.username = b.username AND b.date < a.ended_at AND a.date < b.ended_at
GROUP BY ALL
HAVING count(*) > 1
