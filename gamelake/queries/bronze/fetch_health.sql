WITH requests AS (
    SELECT username, fetched_at::DATE AS day, len(games) AS games,
        CASE
            WHEN status IS NULL THEN 'timed_out'
            WHEN status = 200 THEN if(games IS NULL, 'broken_body', 'usable')
            WHEN status = 404 THEN 'not_found'
            WHEN status = 429 THEN 'throttled'
            ELSE 'other_error'
        END AS outcome
    FROM archive_responses
    LEFT JOIN (SELECT response_id, games FROM usable_responses) USING (response_id)
)
SELECT day, outcome, count(*) AS request_count, count(DISTINCT username) AS player_count,
    coalesce(sum(games), 0)::BIGINT AS game_count,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share_of_day
FROM requests
GROUP BY day, outcome
