SELECT eco_tag AS tag_eco, eco AS book_eco,
    CASE
        WHEN eco_tag IS NULL THEN if(eco IS NULL, 'neither', 'no_tag')
        WHEN eco IS NULL THEN 'no_book'
        WHEN eco = eco_tag THEN 'same'
        WHEN eco[1] = eco_tag[1] THEN 'same_letter'
        ELSE 'different'
    END AS verdict,
    count(*) AS game_count,
    count(*) / sum(count(*)) OVER (PARTITION BY eco_tag) AS share_of_tag
FROM classified__site_games JOIN pgn_eco_tag USING (row_id)
GROUP BY eco_tag, eco
