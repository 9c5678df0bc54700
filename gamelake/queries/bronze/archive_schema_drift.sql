WITH RECURSIVE members AS (
    SELECT path, modified_at, position, NULL::VARCHAR AS member_path, game AS content
    FROM file_objects
    UNION ALL
    SELECT parent.path, modified_at, position, concat_ws('.', member_path, child.key), child.value
    FROM members AS parent, json_each(content) AS child
    WHERE json_type(content) = 'OBJECT'
)
SELECT member_path,
    CASE coalesce(json_type(content), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(DISTINCT (path, position)) AS game_count,
    count(DISTINCT path) AS file_count,
    min(modified_at) AS first_seen,
    max(modified_at) AS last_seen,
    game_count / (SELECT count(*) FROM file_objects) AS share
FROM members
WHERE member_path IS NOT NULL
GROUP BY 1, 2
