WITH both_books AS (
    SELECT *, (
        SELECT arg_max(entry, ply_count) FROM entries__openings_csv_scan AS entry
        WHERE starts_with(move_text, entry.path || ' ')
    ) AS line
    FROM classified__raw_games
)
SELECT row_id, username, eco AS old_eco, family AS old_family, opening AS old_opening,
    line.eco AS new_eco, line.family AS new_family, line.name AS new_opening
FROM both_books
WHERE [eco, family, opening] IS DISTINCT FROM [line.eco, line.family, line.name]
