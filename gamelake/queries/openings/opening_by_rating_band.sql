SELECT time_class, rating_band, family, count(*) AS game_count, avg(score) AS white_score,
    count(*) FILTER (outcome = 'draw') / count(*) AS draw_share,
    avg(matched_plies) AS mean_book_plies,
    count(*) / sum(count(*)) OVER (PARTITION BY time_class, rating_band) AS share_of_band
FROM (
    SELECT *, ((white_rating::BIGINT + black_rating) // 400 * 200)::INT AS rating_band
    FROM classified__site_games
)
WHERE score IS NOT NULL AND rules = 'chess' AND white_rating >= 1 AND black_rating >= 1
GROUP BY time_class, rating_band, family
