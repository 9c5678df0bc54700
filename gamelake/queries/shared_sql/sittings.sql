-- The live games of $source with the number of their player's sitting.
WITH live AS (
    SELECT *,
        lag(win_loss) OVER earlier AS previous,
        coalesce(date > max(ended_at) OVER earlier + INTERVAL 1800 SECONDS, true) AS opens
    FROM numbered__$source
    WHERE duration >= 0 AND time_class IS DISTINCT FROM 'daily'
    WINDOW earlier AS (
        PARTITION BY username ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, sum(opens::INT) OVER (PARTITION BY username ORDER BY place) AS sitting FROM live
