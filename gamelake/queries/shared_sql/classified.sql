-- Every row of $source with its moves and the longest book line that begins them.
SELECT * EXCLUDE (line), line.eco, line.family, line.name AS opening,
    coalesce(line.ply_count, 0) AS matched_plies
FROM (
    SELECT *, (
        SELECT arg_max(entry, ply_count) FROM opening_dictionary AS entry
        WHERE starts_with(move_text, entry.path || ' ')
    ) AS line
    FROM (SELECT *, array_to_string(moves, ' ') || ' ' AS move_text FROM moved__$source)
)
