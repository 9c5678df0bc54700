-- Every row of $source with the month that its url names.
SELECT * EXCLUDE (y, m, is_valid),
    if(is_valid, y, NULL) AS archive_year, if(is_valid, m, NULL) AS archive_month
FROM (
    SELECT *,
        string_split(rtrim(url, '/'), '/') AS segments,
        try_cast(regexp_extract(segments[-2], '^[0-9]+$') AS INT) AS y,
        try_cast(regexp_extract(segments[-1], '^[0-9]+$') AS INT) AS m,
        y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AS is_valid
    FROM $source
)
