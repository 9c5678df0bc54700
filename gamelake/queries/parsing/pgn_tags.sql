WITH lines AS (
    SELECT row_id, generate_subscripts(texts, 1) AS line_no,
        regexp_extract(unnest(texts), '^\[(\w+) +"([^"]*)"\]\r?$', ['name', 'value']) AS tag
    FROM (SELECT row_id, string_split(pgn, chr(10)) AS texts FROM raw_games)
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY line_no)::INT - 1 AS position,
    tag.name AS tag_name, tag.value AS tag_value
FROM lines
WHERE tag.name <> ''
