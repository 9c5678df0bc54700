WITH used AS (
    SELECT * FROM classified__own_games
    WHERE score IS NOT NULL AND family IS NOT NULL
        AND user_rating BETWEEN 1 AND 4000 AND opponent_rating BETWEEN 1 AND 4000
)
SELECT username, color_played, family, count(*) AS game_count, avg(score) AS mean_score,
    avg(1 / (1 + 10 ** ((opponent_rating - user_rating) / 400))) AS mean_expected,
    (
        SELECT avg(peer.score) FROM used AS peer
        WHERE peer.username <> used.username AND peer.color_played = used.color_played
            AND peer.family = used.family
    ) AS peer_score
FROM used
GROUP BY username, color_played, family
HAVING count(*) >= 5
