SELECT * FROM raw_matches UNION ALL SELECT * FROM raw_matches
