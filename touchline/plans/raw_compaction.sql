SELECT DISTINCT * FROM raw_matches
