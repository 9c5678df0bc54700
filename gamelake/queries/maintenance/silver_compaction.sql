SELECT * EXCLUDE (action) FROM silver_upsert
