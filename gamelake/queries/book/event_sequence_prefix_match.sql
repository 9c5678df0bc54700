WITH days AS (
    SELECT user_id, ts::DATE AS day, list(event_type ORDER BY ts, event_id, event_type) AS types
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    GROUP BY ALL
),
funnels (steps, label) AS (
    VALUES (['view'], 'browse'), (['view', 'click'], 'engage'),
        (['view', 'click', 'purchase'], 'convert'), (['signup', 'view'], 'onboard'),
        (['signup', 'view', 'click', 'purchase'], 'activate'), (['error', 'error'], 'stuck')
)
SELECT user_id, day, len(types) AS event_count, arg_max(label, len(steps)) AS label,
    coalesce(max(len(steps)), 0)::INT AS matched_events
FROM days LEFT JOIN funnels ON types[:len(steps)] = steps
GROUP BY user_id, day, types
