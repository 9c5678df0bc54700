WITH shares AS (
    SELECT month_start, family, count(*) AS game_count,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM (SELECT date_trunc('month', date)::DATE AS month_start, family FROM classified__site_games)
    WHERE month_start IS NOT NULL
    GROUP BY month_start, family
)
SELECT *,
    (
        SELECT sum(if(earlier.family IS NOT DISTINCT FROM shares.family, earlier.share, 0))
        FROM shares AS earlier
        WHERE earlier.month_start + INTERVAL 1 MONTH = shares.month_start
    ) AS previous_share,
    rank() OVER (PARTITION BY month_start ORDER BY game_count DESC)::INT AS popularity_rank
FROM shares
