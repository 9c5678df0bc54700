SELECT username, archive_year, archive_month,
    if(response_id IS NULL, 'failed', 'landed') AS outcome, response_id, len(games) AS game_count
FROM archive_fetch_plan LEFT JOIN usable_responses USING (username, archive_year, archive_month)
WHERE action = 'fetch'
QUALIFY 1 = row_number() OVER (
    PARTITION BY username, archive_year, archive_month ORDER BY fetched_at DESC, response_id DESC
)
