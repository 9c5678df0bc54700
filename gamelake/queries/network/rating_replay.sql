WITH RECURSIVE sides AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', date)) AS month_no
    FROM scored_sides
    WHERE rated AND date IS NOT NULL AND time_class IS NOT NULL
),
ratings AS (
    SELECT 0 AS months, player, time_class, 1500::DOUBLE AS rating, count(*) AS game_count,
        count(DISTINCT month_no) AS active_months
    FROM sides
    GROUP BY player, time_class
    UNION ALL
    SELECT months + 1, player, time_class, rating + coalesce(change, 0), game_count, active_months
    FROM ratings LEFT JOIN (
        SELECT side.player, side.time_class,
            least(20, 700 / count(*))
            * sum(points - 1 / (1 + 10 ** ((other.rating - own.rating) / 400))) AS change
        FROM sides AS side
        JOIN ratings AS own ON own.player = side.player AND own.time_class = side.time_class
        JOIN ratings AS other ON other.player = side.opponent AND other.time_class = side.time_class
        WHERE month_no = own.months + 1
        GROUP BY side.player, side.time_class
    ) USING (player, time_class)
    WHERE months < (SELECT max(month_no) FROM sides)
)
SELECT * EXCLUDE (months) FROM ratings WHERE months = (SELECT max(month_no) FROM sides)
