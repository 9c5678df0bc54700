WITH compared AS (
    SELECT row_id, entry.*,
        list_filter(generate_series(1, ply_count), lambda ply: line[ply] <> played[ply]) AS differing
    FROM (SELECT row_id, book_moves AS played FROM pgn_moves)
    JOIN (SELECT *, string_split(path, ' ') AS line FROM opening_dictionary) AS entry
        ON ply_count <= len(played) AND (line[1] = played[1] OR line[2:3] = played[2:3])
),
best AS (
    SELECT * FROM compared
    WHERE len(differing) <= (ply_count >= 6)::INT
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ply_count DESC, len(differing), ord DESC) = 1
)
SELECT row_id, eco, family, name AS opening, coalesce(ply_count, 0) AS matched_plies,
    differing[1]::INT AS differing_ply
FROM raw_games LEFT JOIN best USING (row_id)
