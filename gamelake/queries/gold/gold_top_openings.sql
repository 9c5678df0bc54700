SELECT * FROM opening_win_loss_pivot
QUALIFY 5 >= row_number() OVER (
    PARTITION BY username, time_class, color_played ORDER BY total_games DESC, opening NULLS FIRST
)
