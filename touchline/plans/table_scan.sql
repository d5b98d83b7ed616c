SELECT * FROM raw_matches
