-- Every row of $source with the move tokens of its pgn.
SELECT *,
    nullif(pgn, '')
        .regexp_replace('(?s)\[.*?\]', '', 'g')
        .regexp_replace('\{.*?\}', '', 'g')
        .regexp_replace('[\t-\r\x{85}\p{Z}]+$', '')
        .regexp_replace('(1-0|0-1|1/2-1/2|\*)$', '')
        .regexp_replace('\p{Nd}+\.(\.\.)?', '', 'g')
        .regexp_extract_all('[^\t-\r\x{85}\p{Z}]+') AS moves
FROM $source
