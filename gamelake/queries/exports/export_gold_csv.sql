SELECT 'summary.csv' AS file_name, username,
    'username,win_loss,eco,family,opening,time_class,game_count' AS header,
    count(*) AS row_count, sum(if(win_loss = 'win', game_count, 0))::BIGINT AS win_total
FROM gold_summary
GROUP BY username
UNION ALL
SELECT 'kpis.csv', username,
    'username,time_class,current_rating,rating_change_last_n,win_count,loss_count,draw_count,'
    || 'win_pct,win_count_last_n,loss_count_last_n,draw_count_last_n,win_pct_last_n',
    count(*), sum(win_count)::BIGINT
FROM gold_kpis
GROUP BY username
UNION ALL
SELECT 'top_openings.csv', username,
    'username,time_class,color_played,opening,win_count,loss_count,total_games',
    count(*), sum(win_count)::BIGINT
FROM gold_top_openings
GROUP BY username
