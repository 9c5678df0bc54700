SELECT *, false AS refetched
FROM raw_games ANTI JOIN refetched_games USING (username, archive_year, archive_month)
UNION ALL
SELECT *, true FROM latest_fetches
