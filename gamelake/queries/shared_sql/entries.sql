-- The book lines of $source, one per move path.
WITH lines AS (
    SELECT *,
        pgn.regexp_replace('\p{Nd}+\.', '', 'g').regexp_extract_all('[^\t-\r\x{85}\p{Z}]+') AS moves
    FROM $source
)
SELECT array_to_string(moves, ' ') AS path, len(moves)::INT AS ply_count, ord, eco, family, name,
    count(*) OVER (PARTITION BY moves) AS line_count
FROM lines
WHERE len(moves) > 0
QUALIFY ord = max(ord) OVER (PARTITION BY moves)
