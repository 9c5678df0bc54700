SELECT DISTINCT * FROM refetched_games
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY username, archive_year, archive_month)
