WITH reached AS (
    SELECT outcome, book_moves, unnest(generate_series(0, len(book_moves)))::INT AS depth
    FROM site_games JOIN pgn_moves USING (row_id)
    WHERE rules = 'chess' AND ply_count > 0
),
counted AS (
    SELECT book_moves[:depth] AS line, depth, count(*) AS game_count,
        count(*) FILTER (outcome = 'white') AS white_wins,
        count(*) FILTER (outcome = 'draw') AS draws,
        count(*) FILTER (outcome = 'black') AS black_wins
    FROM reached
    GROUP BY ALL
)
SELECT array_to_string(child.line, ' ') AS path, child.* EXCLUDE (line),
    child.game_count / parent.game_count AS share_of_parent,
    path IN (SELECT node.path FROM opening_tree_nodes AS node) AS in_book
FROM counted AS child JOIN counted AS parent ON parent.line = child.line[:child.depth - 1]
WHERE child.depth > 0 AND child.game_count >= 5
