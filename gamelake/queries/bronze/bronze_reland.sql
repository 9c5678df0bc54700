SELECT username, archive_year, archive_month,
    row_number() OVER (PARTITION BY username, archive_year, archive_month ORDER BY row_id) - 1
        AS position,
    uuid, pgn, refetched
FROM current_rows
