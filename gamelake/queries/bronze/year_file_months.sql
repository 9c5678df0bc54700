WITH timed AS (
    SELECT path, username,
        if(json_type(game, '$.end_time') LIKE '%BIGINT', try_cast(game ->> 'end_time' AS BIGINT), NULL)
            AS end_time
    FROM file_objects
    WHERE regexp_full_match(path, '[^/]*/\d{4}/games\.json')
),
months AS (
    SELECT path, username, year(ended_at)::INT AS archive_year,
        month(ended_at)::INT AS archive_month, count(*) AS game_count
    FROM (
        SELECT *,
            CASE WHEN end_time BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '10000-01-01') - 1
                THEN make_timestamp(end_time * 1000000)
            END AS ended_at
        FROM timed
    )
    GROUP BY ALL
)
SELECT *,
    archive_year IS NOT NULL AND (
        (username, archive_year, archive_month)
            IN (SELECT (username, archive_year, archive_month) FROM raw_games)
        OR printf('%s/%04d/%02d/games.json', username, archive_year, archive_month)
            IN (SELECT path FROM archive_files)
    ) AS is_staged
FROM months
