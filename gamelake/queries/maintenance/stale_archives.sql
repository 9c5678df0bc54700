WITH archives AS (
    SELECT username, archive_year, archive_month, max(fetched_at) AS last_fetched_at,
        count(*) AS game_count,
        try(make_date(archive_year, archive_month, 1)) + INTERVAL 1 MONTH AS closed_at
    FROM raw_games
    WHERE archive_year BETWEEN 1 AND 9999
    GROUP BY username, archive_year, archive_month
)
SELECT username, archive_year, archive_month, last_fetched_at, game_count,
    (epoch_us(closed_at) - epoch_us(last_fetched_at)) // 1000000 AS uncovered_seconds,
    coalesce(bool_or(fetched_at >= closed_at), false) AS repaired
FROM archives LEFT JOIN refetched_games USING (username, archive_year, archive_month)
WHERE last_fetched_at < closed_at
GROUP BY ALL
