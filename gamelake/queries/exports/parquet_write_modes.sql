WITH before AS (SELECT time_class, win_loss FROM cleaned__raw_games),
fresh AS (
    SELECT time_class, win_loss FROM cleaned__refetched_games WHERE time_class IN ('bullet', 'blitz')
),
stored AS (
    SELECT 'replace_partitions' AS write_mode, * FROM before ANTI JOIN fresh USING (time_class)
    UNION ALL SELECT unnest(['replace_partitions', 'replace_all']), * FROM fresh
    UNION ALL SELECT 'fail_if_exists', * FROM before
)
SELECT write_mode, time_class, count(*) AS game_count,
    count(*) FILTER (win_loss = 'win') AS win_count, write_mode = 'fail_if_exists' AS refused
FROM stored
GROUP BY ALL
