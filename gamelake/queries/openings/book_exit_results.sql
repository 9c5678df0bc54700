WITH followed AS (
    SELECT *, (
        SELECT coalesce(max(node.depth), 0) FROM opening_tree_nodes AS node
        WHERE starts_with(move_text, node.path || ' ')
    ) AS depth
    FROM classified__own_games
    WHERE rules = 'chess' AND len(moves) > 0
)
SELECT username, color_played,
    CASE
        WHEN depth = len(moves) THEN 'nobody'
        WHEN (depth % 2 = 0) = (color_played = 'white') THEN 'player'
        ELSE 'opponent'
    END AS left_by,
    count(*) AS game_count, avg(depth) AS mean_book_plies, avg(score) AS mean_score
FROM followed
GROUP BY ALL
