SELECT 'raw_teams' AS table_name, season_id, max(loaded_at) AS latest_loaded_at, count(DISTINCT loaded_at) AS loads, count(*) FILTER (WHERE loaded_at IS NULL) AS null_stamps, count(*) AS rows FROM raw_teams GROUP BY season_id
UNION ALL
SELECT 'raw_players' AS table_name, season_id, max(loaded_at) AS latest_loaded_at, count(DISTINCT loaded_at) AS loads, count(*) FILTER (WHERE loaded_at IS NULL) AS null_stamps, count(*) AS rows FROM raw_players GROUP BY season_id
UNION ALL
SELECT 'raw_matches' AS table_name, season_id, max(loaded_at) AS latest_loaded_at, count(DISTINCT loaded_at) AS loads, count(*) FILTER (WHERE loaded_at IS NULL) AS null_stamps, count(*) AS rows FROM raw_matches GROUP BY season_id
