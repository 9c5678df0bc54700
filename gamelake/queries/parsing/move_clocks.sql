WITH readings AS (
    SELECT row_id, base, increment, generate_subscripts(clocks, 1)::INT AS ply,
        string_split(unnest(clocks), ':')::DECIMAL(9, 1)[] AS parts
    FROM (
        SELECT *,
            regexp_extract_all(pgn, '\[%clk[\t-\r ]+(\d{1,3}:\d\d:\d\d(\.\d)?)\]', 1) AS clocks
        FROM controlled__raw_games
    )
)
SELECT row_id, ply, if(ply % 2 = 1, 'white', 'black') AS side,
    (36000 * parts[1] + 600 * parts[2] + 10 * parts[3])::BIGINT AS clock_tenths,
    if(base IS NULL, NULL, lag(clock_tenths, 2, base) OVER (PARTITION BY row_id ORDER BY ply))
        + increment - clock_tenths AS spent_tenths
FROM readings
