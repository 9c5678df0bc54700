WITH by_csv_book AS (
    SELECT username, win_loss, time_class, (
        SELECT arg_max(entry, ply_count) FROM entries__openings_csv_scan AS entry
        WHERE starts_with(move_text, entry.path || ' ')
    ) AS line
    FROM silver__typed__file_objects
)
SELECT username, win_loss, line.eco AS eco, line.family AS family, line.name AS opening, time_class,
    count(*) AS game_count
FROM by_csv_book
GROUP BY ALL
