WITH RECURSIVE fields AS (
    SELECT line_no, []::VARCHAR[] AS cells, line_text || ',' AS rest
    FROM opening_csv
    WHERE line_no > (SELECT min(line_no) FROM opening_csv) AND line_text <> ''
    UNION ALL
    SELECT line_no, list_append(cells, nullif(replace(cut.quoted, '""', '"') || cut.plain, '')), cut.rest
    FROM (
        SELECT *,
            '(?s)^(?:"((?:[^"]|"")*)")?((?:[^",][^,]*)?),(.*)$' AS first_cell,
            regexp_extract(
                rest, '(?s)^(?:"((?:[^"]|"")*)")?((?:[^",][^,]*)?),(.*)$', ['quoted', 'plain', 'rest']
            ) AS cut
        FROM fields
    )
    WHERE regexp_matches(rest, first_cell)
)
SELECT line_no AS ord, cells[1] AS eco, cells[2] AS family, cells[3] AS name, cells[4] AS pgn
FROM fields
WHERE rest = '' AND len(cells) <= 4
