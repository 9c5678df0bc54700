WITH followed AS (
    SELECT *, (
        SELECT coalesce(max(node.depth), 0) FROM opening_tree_nodes AS node
        WHERE starts_with(move_text, node.path || ' ')
    ) AS depth
    FROM classified__site_games
    WHERE rules = 'chess'
)
SELECT coalesce(array_to_string(moves[:depth], ' '), '') AS book_path, moves[depth + 1] AS next_move,
    depth, count(*) AS game_count,
    count(DISTINCT if(depth % 2 = 0, white_name, black_name)) AS player_count
FROM followed
WHERE len(moves) > depth
GROUP BY ALL
HAVING count(*) >= 3
