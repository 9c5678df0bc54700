SELECT time_class, (floor(gap / 50) * 50)::INT AS gap_band, count(*) AS game_count,
    count(*) FILTER (outcome = 'draw') AS draw_count,
    count(*) FILTER (gap * (score - 0.5) < 0) AS upset_count,
    avg(score) AS white_score, avg(1 / (1 + 10 ** (-gap / 400))) AS expected_score
FROM (
    SELECT *, white_rating - black_rating AS gap FROM site_games
    WHERE score IS NOT NULL AND white_rating BETWEEN 1 AND 4000 AND black_rating BETWEEN 1 AND 4000
)
GROUP BY ALL
