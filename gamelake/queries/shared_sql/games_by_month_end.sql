SELECT game.*, month::DATE AS scope
FROM cleaned__raw_games AS game
JOIN generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months (month)
    ON date < month + INTERVAL 1 MONTH
