WITH archives AS (
    SELECT username, archive_year, archive_month, count(*) AS game_count FROM raw_games GROUP BY ALL
),
first_seen AS (
    SELECT name, uuid, archive_year, archive_month
    FROM (SELECT *, unnest([lower(white.username), lower(black.username)]) AS name FROM raw_games)
    WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, uuid ORDER BY archive_year, archive_month) = 1
)
SELECT username, archive_year, archive_month, game_count,
    count(*) AS missing_count, min(uuid) AS first_missing_id
FROM archives JOIN first_seen USING (archive_year, archive_month)
WHERE name = lower(username)
    AND NOT EXISTS (
        SELECT 1 FROM raw_games AS own WHERE lower(own.username) = name AND own.uuid = first_seen.uuid
    )
GROUP BY ALL
