SELECT
    row_number() OVER (
        ORDER BY time_class DESC NULLS LAST, win_loss DESC, game_count DESC,
            eco NULLS FIRST, family NULLS FIRST, opening NULLS FIRST
    ) AS line_no,
    * EXCLUDE (username)
FROM gold_summary
WHERE username = 'quorvexbot'
