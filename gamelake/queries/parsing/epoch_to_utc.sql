SELECT row_id,
    CASE WHEN end_time BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '10000-01-01') - 1
        THEN make_timestamp(end_time * 1000000)
    END AS ended_at
FROM raw_games
