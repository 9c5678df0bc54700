SELECT * EXCLUDE (doc), json_extract(doc, '$.games[*]') AS games
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM addressed__archive_responses)
WHERE status = 200 AND json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.games'), 'ARRAY') = 'ARRAY'
    AND len(games) = len(
        list_filter(json_type(doc, '$.games[*]'), lambda kind: kind = 'OBJECT')
    )
