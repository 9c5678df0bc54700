SELECT row_id,
    nullif(regexp_extract(pgn, '\[ECO[\t-\r\x{85}\p{Z}]+"([A-E]\d\d)"\]', 1), '') AS eco_tag
FROM raw_games
