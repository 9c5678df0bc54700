WITH nodes AS (
    SELECT DISTINCT array_to_string(moves[:depth], ' ') AS path,
        if(depth > 1, array_to_string(moves[:depth - 1], ' '), NULL) AS parent_path,
        depth, moves[depth] AS move
    FROM (
        SELECT string_split(path, ' ') AS moves, unnest(generate_series(1, ply_count))::INT AS depth
        FROM opening_dictionary
    )
)
SELECT nodes.*, ord IS NOT NULL AS is_line, eco, name,
    (SELECT count(*) FROM nodes AS child WHERE child.parent_path = nodes.path) AS child_count
FROM nodes LEFT JOIN opening_dictionary USING (path)
