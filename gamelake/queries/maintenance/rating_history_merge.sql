WITH readings AS (
    SELECT username, time_class, date, arg_max(user_rating, place) AS rating
    FROM numbered__cleaned__merged_rows
    WHERE date IS NOT NULL AND user_rating IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM readings
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY username, time_class ORDER BY date)
)
SELECT username, time_class, date AS valid_from,
    lead(date) OVER (PARTITION BY username, time_class ORDER BY date) AS valid_to,
    rating, valid_to IS NULL AS is_current
FROM changes
