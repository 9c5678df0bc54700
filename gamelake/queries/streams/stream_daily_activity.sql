SELECT ended_at::DATE AS day, nullif(game.time_class, '') AS time_class, count(*) AS row_count,
    count(DISTINCT uuid) + count(*) - count(uuid) AS game_count,
    count(DISTINCT username) AS player_count,
    count(*) FILTER (fetched_at > ended_at + INTERVAL 35 DAYS) AS late_rows
FROM raw_games AS game JOIN epoch_to_utc USING (row_id)
WHERE ended_at IS NOT NULL
GROUP BY 1, 2
