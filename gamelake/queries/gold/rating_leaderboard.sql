SELECT time_class, username, current_rating, rating_change_last_n,
    rank() OVER (PARTITION BY time_class ORDER BY current_rating DESC) AS rating_rank,
    count(*) OVER (PARTITION BY time_class) AS player_count,
    100 * cume_dist() OVER (PARTITION BY time_class ORDER BY current_rating) AS percentile
FROM gold_kpis
WHERE time_class IS NOT NULL AND current_rating IS NOT NULL
